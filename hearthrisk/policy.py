"""Lending policy bands and thresholds shared by scoring, validation and monitoring."""

SEED = 42
VALIDATION_FRACTION = 0.2
FOLDS = 5

# Reference year for borrower and property ages, in both training and scoring.
AGE_REFERENCE_YEAR = 2024

# Placeholder for missing or unseen categorical values.
UNKNOWN = "Unknown"

# Risk categories and their probability cutoffs; each cutoff is the lower bound of the next category.
RISK_CATEGORIES = ("LOW", "MEDIUM", "HIGH", "VERY_HIGH")
RISK_EDGES = (0.2, 0.4, 0.6)
HIGH_RISK_THRESHOLD = RISK_EDGES[1]

# A default is predicted above PREDICTION_THRESHOLD; a loan is declined at or above DECLINE_THRESHOLD.
PREDICTION_THRESHOLD = 0.5
DECLINE_THRESHOLD = 0.3
BUSINESS_THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5)
ENHANCED_MONITORING_THRESHOLD = 0.7

# Maximum number of reasons reported to a declined applicant.
MAX_DECLINE_REASONS = 4

# A model must exceed MIN_AUC to pass validation; groups smaller than MIN_GROUP_SIZE are not reported.
MIN_AUC = 0.7
MIN_GROUP_SIZE = 30

# Age groups, with inclusive upper bounds.
AGE_GROUPS = ("Under 30", "30-45", "45-60", "Over 60")
AGE_EDGES = (0, 30, 45, 60, 100)

# Adverse impact threshold: the minimum ratio of a group's approval rate to the highest group approval rate.
MIN_IMPACT_RATIO = 0.8

# Score distribution bins and their edges; each edge is the lower bound of the next bin.
SCORE_RANGES = ("0.0-0.1", "0.1-0.2", "0.2-0.3", "0.3-0.4", "0.4-0.5", "0.5+")
SCORE_EDGES = (0.1, 0.2, 0.3, 0.4, 0.5)

# Warning and critical drift thresholds, as the relative change in a feature's mean.
DRIFT_WARNING = 0.03
DRIFT_CRITICAL = 0.05

# Endpoint error rates above which a daily alert or an hourly alarm is raised.
MAX_DAILY_ERROR_RATE = 0.01
MAX_HOURLY_ERROR_RATE = 0.05

# Dashboard time ranges in days, and the window duration for operational metrics.
DASHBOARD_RANGES = (1, 7, 30)
METRIC_WINDOW = "300 seconds"

RELEASE_WORKFLOW = "release-main"
