"""Trial protocol constants used by the standard reports."""

MELANOMA = "melanoma"
HEALTHY = "healthy"
STUDY_DRUG = "miraclib"
RESPONDER, NON_RESPONDER = "yes", "no"
MALE, FEMALE = "M", "F"

# Specimen types. Baselines and comparisons use peripheral blood mononuclear cells.
PBMC = "PBMC"
SPECIMEN_TYPES = (PBMC, "WB", "TIL")

BASELINE_TIME = 0
FINAL_TIME = 14
PLANNED_TIMES = (BASELINE_TIME, 7, FINAL_TIME)
ENROLMENT_AGES = (50, 79)

LYMPHOCYTES = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell")

# Display labels and layout settings for the reports and the dashboard.
ALL_STUDIES = "All Studies"
ANY_VALUE = "All"
NOT_ASSESSED = "N/A"
TIME_AXIS = (0, 10, 20)
PAGE_SIZE = 100
