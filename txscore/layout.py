"""Column names and size constants shared by the transaction log, the features and the models."""

from typing import NamedTuple

KEY = "app_id"
ORDER = ("transaction_number", "file_no")
# Column stored alongside packed sequences that lists the bit width of each feature.
CODE_BITS = "code_bits"

# Categorical transaction columns, in model input order, mapped to their maximum valid code.
CARDINALITIES = {
    "currency": 11,
    "operation_kind": 7,
    "card_type": 175,
    "operation_type": 22,
    "operation_type_group": 4,
    "ecommerce_flag": 3,
    "payment_system": 7,
    "income_flag": 3,
    "mcc": 108,
    "country": 24,
    "city": 163,
    "mcc_category": 28,
    "day_of_week": 7,
    "hour": 24,
    "weekofyear": 53,
}
PRODUCT_CARDINALITY = 5

# Numeric transaction columns, mapped to the number of bins used for the neural network inputs.
BIN_COUNTS = {"amnt": 10, "days_before": 23, "hour_diff": 10}

CODE_COLUMNS = tuple(CARDINALITIES)
FEATURES = (*CODE_COLUMNS, *BIN_COUNTS)

# amnt = ln(1 + monetary amount) / AMOUNT_SCALE
AMOUNT_SCALE = 17.8209

MAX_SEQUENCE_LENGTH = 750
FILES_PER_CHUNK = 5
SCORING_BATCH_SIZE = 128
TRAINING_BATCH_SIZE = 64
LOSS_REPORT_BATCHES = 500


class EnsembleMember(NamedTuple):
    """A model in the ensemble: its name in a model release, its score column and its score file."""

    model: str
    column: str
    file: str


TREE_MEMBERS = tuple(
    EnsembleMember(f"model_{n}", f"sol_{n}", f"sol_{n}.csv") for n in (9, 10, 12, 13)
)
NETWORK_MEMBERS = tuple(
    EnsembleMember(f"nn_model_{n}", f"score_{n}", f"nn_mod{n}.csv") for n in (1, 2, 3)
)

TREE_SCORE_COLUMNS = tuple(member.column for member in TREE_MEMBERS)
NETWORK_SCORE_COLUMNS = tuple(member.column for member in NETWORK_MEMBERS)
SCORE_COLUMNS = TREE_SCORE_COLUMNS + NETWORK_SCORE_COLUMNS
