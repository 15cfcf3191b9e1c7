"""Constants, column names and schemas shared by all jobs."""

# Time is measured in samples. The samples per hour are fixed, regardless of a segment's own sampling rate.
SAMPLES_PER_SECOND = 125
HOUR_SAMPLES = 450_000

# Patients are scored after each of these hours; hour 0 marks whole-stay features.
HOURS = tuple(range(1, 13))
WHOLE_STAY = 0
READ_LIMIT_HOURS = 15

# Minimum sample count: inclusive for a segment, exclusive for a patient's series.
MIN_SAMPLES = 200

# A beat is a sample above the threshold that is the maximum within the radius on both sides (earliest on ties).
BEAT_THRESHOLD = 0.5
BEAT_RADIUS = 25

# Split of the archive's batches into training and prediction sets.
TRAIN_BATCHES = (0, 1, 2, 3, 4, 5)
PREDICT_BATCHES = (6, 7)

# Feature columns in model input order, their sentinel value when a recording does not extend past the hour,
# and the label column (1 = died, 0 = survived).
FEATURES = ("f_min", "f_max", "f_mean", "f_median", "f_mode", "f_std", "f_kurtosis")
UNFILLED_VALUE = -1.0
LABEL_COLUMN = "mortality_flag"

# A result row has one probability per hour and a hospital service, which is a placeholder until it is looked up.
HOUR_COLUMNS = tuple(f"h{hour}" for hour in HOURS)
PLACEHOLDER_SERVICE = "Test"

# Key columns. In the archive a patient can have a folder in more than one batch.
PATIENT_KEY = ("patient_id",)
SEGMENT_KEY = ("patient_id", "record_name")
FOLDER_KEY = ("batch", "patient_id")
FOLDER_SEGMENT_KEY = ("batch", "patient_id", "record_name")

FEATURE_FIELDS = ", ".join(f"{name} DOUBLE" for name in FEATURES)
HOUR_FIELDS = ", ".join(f"{name} DOUBLE" for name in HOUR_COLUMNS)
TRAINING_KEY = (*FOLDER_KEY, "row_id")
TRAINING_SCHEMA = (
    f"batch INT, patient_id BIGINT, row_id BIGINT, {FEATURE_FIELDS}, {LABEL_COLUMN} INT"
)
RESULT_COLUMNS = ("id", *HOUR_COLUMNS, "services")
RESULT_SCHEMA = f"id BIGINT, {HOUR_FIELDS}, services STRING"
