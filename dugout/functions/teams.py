"""Club nicknames to team codes."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fielding boards name clubs by nickname; these are the 32 nicknames in use
# since 2015 and their 30 team codes (two clubs changed or shortened names).
TEAM_NAME_TO_ABBREV = {
    "Angels": "LAA", "Astros": "HOU", "Athletics": "OAK",
    "Blue Jays": "TOR", "Braves": "ATL", "Brewers": "MIL",
    "Cardinals": "STL", "Cubs": "CHC", "D-backs": "ARI",
    "Diamondbacks": "ARI", "Dodgers": "LAD", "Giants": "SF",
    "Guardians": "CLE", "Indians": "CLE", "Mariners": "SEA",
    "Marlins": "MIA", "Mets": "NYM", "Nationals": "WSH",
    "Orioles": "BAL", "Padres": "SD", "Phillies": "PHI",
    "Pirates": "PIT", "Rangers": "TEX", "Rays": "TB",
    "Red Sox": "BOS", "Reds": "CIN", "Rockies": "COL",
    "Royals": "KC", "Tigers": "DET", "Twins": "MIN",
    "White Sox": "CWS", "Yankees": "NYY",
}

# The sentinel fielding boards use for a player who played for several clubs.
MULTI_TEAM = "---"


def team_abbrev(name: Column) -> Column:
    """Exact-match lookup (case and spacing matter); unknown or null gives null."""
    mapping = F.create_map(*[F.lit(x) for x in itertools.chain(*TEAM_NAME_TO_ABBREV.items())])
    return F.try_element_at(mapping, name)
