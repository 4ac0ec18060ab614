"""Fixed labels, lookups and column lists of the catalog model.

Every operator takes these as default arguments, so a caller can swap any of
them; the values here define the standard catalog features and must stay
exactly as written for results to agree with the published definitions.
"""

from __future__ import annotations

# Reference year for title age; fixed so results never depend on the clock.
CURRENT_YEAR = 2026

# Release eras in display order.
ERA_ORDER = (
    "Classic (Pre-2000)",
    "Golden Age (2000-2010)",
    "Modern (2011-2020)",
    "Current (2021+)",
    "Unknown",
)

# Binge categories in display order.
BINGE_ORDER = (
    "Quick Watch (< 2h)",
    "Weekend Watch (2-5h)",
    "Week Binge (5-13h)",
    "Standard Series (13-50h)",
    "Long Commitment (50+ h)",
    "Unknown",
)

# Estimated minutes per episode by exact format text; anything else gets the default.
DURATION_MINUTES = {
    "TV": 24,
    "Movie": 90,
    "OVA": 25,
    "ONA": 25,
    "Special": 20,
    "Music": 4,
    "TV Short": 5,
    "CM": 1,
    "PV": 2,
}
DEFAULT_DURATION_MINUTES = 24

# Studios whose presence sets the top-tier flag (compared ignoring case).
TOP_STUDIOS = (
    "Madhouse",
    "Ufotable",
    "Kyoto Animation",
    "MAPPA",
    "Bones",
    "Studio Ghibli",
    "Wit Studio",
    "Production I.G",
)

# Source-material rules: (label, substrings of the lower-cased text); the first match wins.
SOURCE_RULES = (
    ("Printed Text", ("manga", "light novel", "novel", "book", "web manga", "4-koma")),
    ("Digital/Game", ("game", "visual novel", "card game")),
    ("Original", ("original",)),
    ("Other Media", ("music", "radio", "picture book")),
)
SOURCE_MISSING_LABEL = "Unknown"
SOURCE_OTHER_LABEL = "Other"

# Text values that a CSV export uses for "missing"; matched exactly, case and blanks included.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Columns turned into numbers by coerce_numeric.
NUMERIC_COLUMNS = (
    "score",
    "scored_by",
    "rank",
    "popularity",
    "members",
    "favorites",
    "episodes",
    "year",
    "watching",
    "completed",
    "on_hold",
    "dropped",
    "plan_to_watch",
    "total",
)

# Numeric columns of the title export, in report order.
DETAIL_NUMERIC_COLUMNS = ("year", "score", "scored_by", "rank", "popularity", "members", "favorites", "episodes")

# Audience list states of the counts table and of the update feed.
LIST_STATES = ("watching", "completed", "on_hold", "dropped", "plan_to_watch")

# Features scaled by scale_features.
SCALING_COLUMNS = ("score", "members", "favorites", "episodes", "Engagement_Ratio", "Completion_Ratio", "Drop_Rate")

# Candidate columns of the correlation matrix.
CORRELATION_COLUMNS = (
    "score",
    "scored_by",
    "members",
    "favorites",
    "episodes",
    "rank",
    "popularity",
    "watching",
    "completed",
    "dropped",
)

# Columns whose missing share the profile reports.
MISSING_PROFILE_COLUMNS = ("score", "year", "year_clean", "episodes", "members", "favorites")

# Default columns of the data explorer listing.
EXPLORER_COLUMNS = (
    "title",
    "type",
    "score",
    "episodes",
    "year_clean",
    "members",
    "Engagement_Ratio",
    "Completion_Ratio",
    "Drop_Rate",
    "Binge_Category",
)

# Regression features of score_linear_model.
LINEAR_MODEL_FEATURES = (
    "members_zscore",
    "favorites_zscore",
    "episodes_zscore",
    "Engagement_Ratio_zscore",
    "Completion_Ratio_zscore",
    "Drop_Rate_zscore",
)

# Filter fallbacks when a column has no values at all.
SCORE_BOUNDS_FALLBACK = (0.0, 10.0)
YEAR_BOUNDS_FALLBACK = (1960, CURRENT_YEAR)

# Sampling and ranking defaults.
SAMPLE_SIZE = 2000
SAMPLE_SEED = 42
TOP_N = 12
HISTOGRAM_BINS = 40
TRENDLINE_POINTS = 100
STUDIO_MIN_COUNT = 10
