from hypothesis import given
from hypothesis import strategies as st

from dugout.functions.names import sanitize_name, sanitize_names


def test_documented_examples():
    assert sanitize_names(["K%", "wFB/C", "Stuff+", "ERA-"]) == ["K_pct", "wFB_per_C", "Stuff_plus", "ERA_minus"]


def test_edge_rules():
    assert sanitize_names(["K-BB%"]) == ["K_BB_pct"]
    assert sanitize_names(["Stf+ FA", "FA% (sc)"]) == ["Stf_plus_FA", "FA_pct_sc"]
    assert sanitize_names(["last_name, first_name"]) == ["last_name_first_name"]
    assert sanitize_names(["1B"]) == ["_1B"]
    assert sanitize_names(["WPA", "-WPA", "+WPA"]) == ["WPA", "WPA_1", "plusWPA"]
    assert sanitize_names(["xBA", "xba", "XBA"]) == ["xBA", "xba_1", "XBA_2"]
    assert sanitize_names(["a", "A", "A_1"]) == ["a", "A_1", "A_1_1"]
    assert sanitize_name("???", 0) == "col_0"
    assert sanitize_names(["x", "???"]) == ["x", "col_1"]


names = st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=12)


@given(names)
def test_unique_ignoring_case(cols):
    out = sanitize_names(cols)
    assert len({c.lower() for c in out}) == len(out)


@given(names)
def test_second_pass_changes_nothing(cols):
    out = sanitize_names(cols)
    assert sanitize_names(out) == out


@given(names)
def test_only_safe_characters(cols):
    for c in sanitize_names(cols):
        assert c and all(ch.isascii() and (ch.isalnum() or ch == "_") for ch in c)
        assert not c[0].isdigit()
