"""The publisher's conventions, which every edition of the first-name dataset should follow."""

from decimal import Decimal

from panelkit.functions.periods import Span

FIRST_YEAR = 1900
LAST_YEAR = 2025

# Geographic levels. Each is published independently and is not a rollup of another.
NATION = "FRANCE"
REGION = "REG"
DEPARTMENT = "DEP"
LEVELS = (NATION, REGION, DEPARTMENT)

# Regex for valid zone codes at each level.
ZONE_PATTERNS = {NATION: "F", REGION: "[0-9]{2}", DEPARTMENT: "[0-9]{2}|2[AB]|97[1-6]"}

# Start year of each zone added to the dataset after FIRST_YEAR.
LATE_START_YEARS = {(DEPARTMENT, "976"): 2012, (REGION, "06"): 2012}

# Maps source sex codes to their staging values.
SEX_CODES = {"1": "M", "2": "F"}
SEXES = tuple(SEX_CODES.values())

# Counts are rounded to a multiple of this step; cells that round to zero are omitted.
ROUNDING_STEP = 5
MAX_ROUNDING_ERROR = ROUNDING_STEP // 2

# Prefix of catch-all entries, which aggregate several rare names.
CATCH_ALL_PREFIX = "_"

# Maximum share of national births that can be missing from regional totals without a warning.
MAX_REGIONAL_GAP = Decimal("0.15")


def edition_years(last_year: int) -> Span:
    """Return the year range covered by the edition ending in ``last_year``."""
    return Span(FIRST_YEAR, last_year)


YEARS = edition_years(LAST_YEAR)
