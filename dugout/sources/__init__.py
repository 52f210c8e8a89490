"""Reading landed data, staging files and writing warehouse tables."""
