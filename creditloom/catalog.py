"""Table names and well-known column names for the lender's data."""

TRAIN_TABLE = "application_train"
TEST_TABLE = "application_test"
FEED_TABLE = "application_feed"
OUTCOMES_TABLE = "loan_outcomes"
WEIGHTS_TABLE = "model_weights"
TREES_TABLE = "model_trees"
CSV_FILES_TABLE = "csv_files"
CSV_LINES_TABLE = "csv_lines"

ID = "sk_id_curr"
LABEL_COL = "target"
OUTLET_COL = "outlet_code"
REGION_COL = "region_name"
INCOME_COL = "amt_income_total"
CREDIT_COL = "amt_credit"
AGE_COL = "days_birth"

# Features whose histograms are plotted and monitored.
KEY_FEATURE_COLUMNS = (INCOME_COL, CREDIT_COL, AGE_COL)

# Probability-of-default scores purchased from credit bureaus. The main score is almost always populated.
BUREAU_SCORE_COLUMNS = ("ext_risk_1", "ext_risk_2", "ext_risk_3")
MAIN_SCORE_COL = "ext_risk_2"

# Feed columns that hold message metadata rather than application data.
MESSAGE_COLUMNS = ("message_id", "changed_at", "received_at", "clerk_note")

# Sort keys for deduplicating application versions and loan outcomes; the record that sorts last is current.
MESSAGE_ORDER_COLUMNS = ("changed_at", "message_id")
OUTCOME_ORDER_COLUMNS = ("observed_at", "outcome_id")
