"""Housing pipeline configuration: per-column preprocessing rules and model hyperparameters."""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from parcelcast.models.settings import BoostingSettings
from parcelcast.operators.screening import ScreeningRules
from parcelcast.operators.snapshots import Period

STRUCTURE_VALUE = "structuretaxvaluedollarcnt"
TAX_VALUE = "taxvaluedollarcnt"
TAX_AMOUNT = "taxamount"
YEAR_BUILT = "yearbuilt"
QUALITY = "buildingqualitytypeid"

# Derived ratios as (numerator, denominator), and derived sums.
RATIOS = {
    "living_area_prop": ("calculatedfinishedsquarefeet", "lotsizesquarefeet"),
    "value_ratio": ("taxvaluedollarcnt", "taxamount"),
    "value_prop": ("structuretaxvaluedollarcnt", "landtaxvaluedollarcnt"),
    "per_price": ("taxvaluedollarcnt", "calculatedfinishedsquarefeet"),
    "landperprice": ("landtaxvaluedollarcnt", "lotsizesquarefeet"),
    "structtax_ratio": ("structuretaxvaluedollarcnt", "taxvaluedollarcnt"),
    "landtax_ratio": ("landtaxvaluedollarcnt", "taxvaluedollarcnt"),
}
SUMS = {
    "location": ("latitude", "longitude"),
    "allroomcnt": ("bedroomcnt", "bathroomcnt"),
}

# Other derived columns: building age, the city's mean structure value and the parcel's deviation from it.
AGE = "life"
CITY_MEAN = "n_avg_structuretaxvaluedollarcnt"
CITY_DEVIATION = "n_dev_structuretaxvaluedollarcnt"

DATE_PREFIX = "transaction"
DATE_PARTS = (
    "transaction_year",
    "transaction_month",
    "transaction_day",
    "transaction_quarter",
)

# Columns where null means "none" and is filled with zero.
ZERO_FILLED = (
    "decktypeid",
    "threequarterbathnbr",
    "finishedfloor1squarefeet",
    "finishedsquarefeet6",
    "finishedsquarefeet12",
    "finishedsquarefeet15",
    "fips",
    "fireplacecnt",
    "fullbathcnt",
    "garagecarcnt",
    "garagetotalsqft",
    "pooltypeid2",
    "unitcnt",
    "numberofstories",
    "poolcnt",
    "poolsizesum",
    "pooltypeid10",
    "yardbuildingsqft17",
    "taxdelinquencyyear",
    "structuretaxvaluedollarcnt",
    "landtaxvaluedollarcnt",
)
ZERO_FILLED_FLAGS = ("hashottuborspa",)

# Columns imputed with the snapshot mean, and columns forward-filled from the previous row.
MEAN_FILLED = (
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "roomcnt",
    "taxvaluedollarcnt",
)
FORWARD_FILLED = (
    "latitude",
    "longitude",
    "regionidcounty",
    "regionidcity",
    "regionidneighborhood",
)

# Source column whose mean imputes each ratio. The last three means are far outside their target's usual range.
RATIO_DONORS = {
    "living_area_prop": "living_area_prop",
    "value_ratio": "value_ratio",
    "value_prop": "value_prop",
    "per_price": "per_price",
    "landperprice": "value_ratio",
    "structtax_ratio": "value_prop",
    "landtax_ratio": "per_price",
}

# Year built assigned to a snapshot's first row to seed interpolation, and the reference year for building age.
FIRST_YEAR_BUILT = 1948
AGE_AS_OF = 2018


@dataclass(frozen=True)
class CleaningOptions:
    """Options for cleaning a snapshot.

    Attributes:
        ratio_donors: Maps each ratio to the source column whose mean imputes its missing values.
        first_year_built: Overwrites the first row's year built; None leaves it unchanged.
        age_as_of: Reference year for computing building age.
        estimate_tax: Whether to impute missing tax amounts from the assessed value.
    """

    ratio_donors: Mapping[str, str] = field(default_factory=RATIO_DONORS.copy)
    first_year_built: int | None = FIRST_YEAR_BUILT
    age_as_of: int = AGE_AS_OF
    estimate_tax: bool = False


MAIN_CLEANING = CleaningOptions()

# Feature screening rules for the main jobs (cleaned snapshots) and the date-split jobs (raw snapshots).
MAIN_SCREENING = ScreeningRules(
    excluded=(
        "propertyzoningdesc",
        "transaction_day",
        "transaction_year",
        "calculatedbathnbr",
        "finishedsquarefeet50",
        "censustractandblock",
        "assessmentyear",
        "threequarterbathnbr",
    ),
    numeric_tokens=(
        "sqft",
        "cnt",
        "nbr",
        "living_area_prop",
        "value_prop",
        "ratio",
        "per_price",
        "life",
        "yearbuilt",
    ),
)
DATE_SPLIT_SCREENING = ScreeningRules(
    excluded=("propertyzoningdesc",), numeric_tokens=("sqft", "cnt", "nbr", "number")
)

# Features that are highly correlated with other features.
CORRELATED = (
    "bedroomcnt",
    "fips",
    "landtax_ratio",
    "regionidcounty",
    "garagecarcnt",
    "roomcnt",
    "taxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "structuretaxvaluedollarcnt",
    "finishedfloor1squarefeet",
    "fireplacecnt",
    "pooltypeid10",
    "propertylandusetypeid",
)


@dataclass(frozen=True)
class TrainingOptions:
    """Options for filtering the main jobs' training rows and features.

    Attributes:
        trim_outliers: Whether to exclude sales with outlier labels from training.
        drop_correlated: Whether to drop the features in ``CORRELATED``.
    """

    trim_outliers: bool = False
    drop_correlated: bool = False


MAIN_TRAINING = TrainingOptions()

# Numeric feature matrix for the random-holdout job: ratios, rescaled columns and excluded string columns.
MATRIX_RATIOS = ("living_area_prop", "value_ratio", "value_prop")
DIVISORS = {"latitude": 1e6, "longitude": 1e6, "censustractandblock": 1e12}
MATRIX_EXCLUDED = ("propertycountylandusecode", "propertyzoningdesc")

# Labels with an absolute value at or above this threshold are outliers.
OUTLIER_BOUND = 2

# Validation settings: start date of the date-based holdout, and fraction and seed of the random holdout.
VALIDATION_START = dt.date(2016, 9, 15)
HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 42

# Training and scoring years for the single-year jobs.
TRAINING_YEAR = 2016
SCORING_YEAR = 2017

# Monthly periods and decimal places for the forecast file.
PERIODS = tuple(Period(year, month) for year in (2016, 2017) for month in (10, 11, 12))
PERIOD_COLUMNS = {period.label: period.column for period in PERIODS}
FORECAST_DECIMALS = 4

# Hyperparameters and ensemble sizes for the main, date-split and random-holdout jobs.
MAIN_BOOSTING = BoostingSettings(
    loss="absolute", rounds=550, depth=6, rate=0.03, l2=3.0
)
MAIN_MEMBERS = 6
DATE_SPLIT_BOOSTING = BoostingSettings(
    loss="absolute", rounds=200, depth=6, rate=0.03, l2=3.0
)
DATE_SPLIT_MEMBERS = 5
HOLDOUT_BOOSTING = BoostingSettings(
    loss="squared",
    rounds=1000,
    depth=4,
    rate=0.035,
    l2=0.8,
    min_leaf_rows=5,
    row_sample=0.85,
    column_sample=0.5,
    patience=100,
)
