"""End-to-end jobs over a folder of input tables."""

from importlib import resources

# First line of the queries that build on the common steps from events to scored features.
CONTINUES = "-- continues shared/feature_steps.sql"


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
