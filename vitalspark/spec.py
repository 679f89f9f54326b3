"""Column roles, valid ranges and defaults of the heart-disease exam tables.

Everything that names a clinical column lives here, so operators stay generic:
they take a :class:`TableSpec` (or plain column lists) and never hard-code names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The fourteen raw measurements of an exam, in the order raw files write them.
RAW_MEASUREMENTS = (
    "age", "sex", "cp", "trestbps", "chol", "fbs", "restecg",
    "thalach", "exang", "oldpeak", "slope", "ca", "thal", "target",
)

# Measured on a continuous scale: imputed by median, then standardized.
CONTINUOUS = ("age", "trestbps", "chol", "thalach", "oldpeak")

# Category codes: imputed by mode, then ordinally encoded.
CATEGORICAL = ("sex", "cp", "fbs", "restecg", "exang")

# Model input, continuous features first.
FEATURES = CONTINUOUS + CATEGORICAL

# Too sparse to use (more than 30% missing in the source data).
DROPPED = ("slope", "ca", "thal")

# Raw severity 0 to 4; a patient is positive when it is above 0.
TARGET = "target"
LABEL = "label"

# Inclusive valid range per feature, in the order violations are reported.
VALID_RANGES = (
    ("age", 1.0, 120.0),
    ("trestbps", 50.0, 250.0),
    ("chol", 0.0, 600.0),
    ("thalach", 50.0, 250.0),
    ("oldpeak", 0.0, 10.0),
    ("sex", 0.0, 1.0),
    ("cp", 1.0, 4.0),
    ("fbs", 0.0, 1.0),
    ("restecg", 0.0, 2.0),
    ("exang", 0.0, 1.0),
)

# Scoring output: text for each predicted class.
CLASS_NAMES = ("No Disease", "Disease")

# Defaults for log entries that omit them.
DEFAULT_MODEL_VERSION = "1.0"
DEFAULT_CONTEXT = "inference"

# Seed, test share and fold count of the training workflow.
SEED = 42
TEST_FRACTION = 0.2
FOLDS = 5

# A drift test flags a feature when its p-value is below this.
DRIFT_ALPHA = 0.05

# Share of missing values above which a column is considered too sparse.
SPARSE_THRESHOLD_PCT = 30.0


@dataclass(frozen=True)
class TableSpec:
    """Roles of the columns of one classification table."""

    continuous: tuple[str, ...] = CONTINUOUS
    categorical: tuple[str, ...] = CATEGORICAL
    dropped: tuple[str, ...] = DROPPED
    target: str = TARGET
    label: str = LABEL
    ranges: tuple[tuple[str, float, float], ...] = VALID_RANGES
    raw: tuple[str, ...] = RAW_MEASUREMENTS
    group: str = "site_code"
    extra: dict = field(default_factory=dict)

    @property
    def features(self) -> tuple[str, ...]:
        return self.continuous + self.categorical


HEART = TableSpec()
