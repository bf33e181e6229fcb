"""Column names and defaults shared by all stages."""

APPLICANT_ID_COL = "sk_id_curr"
TARGET_COL = "target"
SPLIT_COL = "split_name"

# Sentinel day offset that source systems write for a missing date, and the application columns that use it.
MISSING_DATE_SENTINEL = 365243
DATE_SENTINEL_COLUMNS = ("days_employed", "days_last_phone_change")

# Explanation methods, in order of preference.
EXPLANATION_METHODS = ("shap", "lime")

DEFAULT_THRESHOLD = 0.5
DEFAULT_SEED = 42
DEFAULT_FOLDS = 5
# Stored candidate to calibrate and explain when none is specified.
DEFAULT_CANDIDATE = "leafwise_tuned_none"
