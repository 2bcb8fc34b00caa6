"""Key columns, calendar constants and category encodings for the university dataset."""

COURSE_KEY = ["code_module", "code_presentation"]
ENROLMENT_KEY = [*COURSE_KEY, "id_student"]
ENROLMENT_WEEK_KEY = [*ENROLMENT_KEY, "week"]

DAYS_PER_WEEK = 7
LAST_WEEK = 39
CUTOFF_DAY = 42
SEED = 42

# Temporal split: models are trained on earlier cohorts and tested on later ones.
TRAIN_PRESENTATIONS = ("2013B", "2013J")
TEST_PRESENTATIONS = ("2014B", "2014J")

# Final results in each outcome class, and the class labels used in reports.
SUCCESS_RESULTS = ("Pass", "Distinction")
AT_RISK_RESULTS = ("Withdrawn", "Fail")
SUCCESS_LABEL = "Pass/Dist"
AT_RISK_LABEL = "Fail/Wdrn"

# Minimum risk score for each escalation tier.
TIER_BOUNDS = {"watch": 0.2, "alert": 0.5, "critical": 0.75}

# Ordinal encodings for final results, prior education and age bands.
RESULT_LEVELS = {"Withdrawn": 0, "Fail": 1, "Pass": 2, "Distinction": 3}
EDUCATION_LEVELS = {
    "No Formal quals": 0,
    "Lower Than A Level": 1,
    "A Level or Equivalent": 2,
    "HE Qualification": 3,
    "Post Graduate Qualification": 4,
}
AGE_LEVELS = {"0-35": 0, "35-55": 1, "55<=": 2}
