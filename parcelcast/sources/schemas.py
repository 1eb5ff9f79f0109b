"""Schema definitions for the input tables."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PARCEL = "parcelid"
FILE_POS = "file_pos"
CITY = "regionidcity"
SALE_ID = "txn_id"
SALE_DATE = "transactiondate"
LABEL = "logerror"
BATCH = "batch"

# Years with a tax roll (snapshot) and a sales table (batch).
YEARS = (2016, 2017)

# Parcel attributes, in table column order.
DOUBLE_ATTRIBUTES = (
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "finishedfloor1squarefeet",
    "finishedsquarefeet6",
    "finishedsquarefeet12",
    "finishedsquarefeet15",
    "finishedsquarefeet50",
    "basementsqft",
    "garagetotalsqft",
    "poolsizesum",
    "yardbuildingsqft17",
    "bedroomcnt",
    "bathroomcnt",
    "calculatedbathnbr",
    "fullbathcnt",
    "threequarterbathnbr",
    "roomcnt",
    "fireplacecnt",
    "garagecarcnt",
    "poolcnt",
    "unitcnt",
    "numberofstories",
    "buildingqualitytypeid",
    "decktypeid",
    "heatingtypeid",
    "pooltypeid2",
    "pooltypeid10",
    "propertylandusetypeid",
    "styletypeid",
    "structuretaxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxvaluedollarcnt",
    "taxamount",
    "yearbuilt",
    "assessmentyear",
    "taxdelinquencyyear",
    "latitude",
    "longitude",
    "fips",
    "censustractandblock",
)
REGION_ATTRIBUTES = (
    "regionidcounty",
    "regionidcity",
    "regionidneighborhood",
    "regionidzip",
)
FLAG_ATTRIBUTES = ("hashottuborspa", "fireplaceflag")
TEXT_ATTRIBUTES = (
    "propertycountylandusecode",
    "propertyzoningdesc",
    "taxdelinquencyflag",
)
ATTRIBUTES = (
    *DOUBLE_ATTRIBUTES,
    *REGION_ATTRIBUTES,
    *FLAG_ATTRIBUTES,
    *TEXT_ATTRIBUTES,
)


def _schema(
    required: Mapping[str, DataType], optional: Mapping[str, DataType]
) -> StructType:
    return StructType(
        [
            StructField(name, dtype, name in optional)
            for name, dtype in {**required, **optional}.items()
        ]
    )


_ATTRIBUTE_TYPES = {
    **dict.fromkeys(DOUBLE_ATTRIBUTES, DoubleType()),
    **dict.fromkeys(REGION_ATTRIBUTES, LongType()),
    **dict.fromkeys(FLAG_ATTRIBUTES, BooleanType()),
    **dict.fromkeys(TEXT_ATTRIBUTES, StringType()),
}
_SALE_TYPES = {PARCEL: LongType(), LABEL: DoubleType(), SALE_DATE: DateType()}

PROPERTIES = _schema({PARCEL: LongType(), FILE_POS: LongType()}, _ATTRIBUTE_TYPES)
SALES = _schema({SALE_ID: LongType()}, _SALE_TYPES)
TEMPLATE = _schema({PARCEL: LongType(), FILE_POS: LongType()}, {})

LINES = _schema(
    {"line_id": LongType(), "file_name": StringType(), "line_text": StringType()}, {}
)
PROPERTY_LINE = _schema({PARCEL: LongType()}, _ATTRIBUTE_TYPES)
SALE_LINE = _schema({}, _SALE_TYPES)

CITY_METRICS = _schema({}, {"city": StringType(), "metrics": ArrayType(DoubleType())})
CITY_COORDS = _schema(
    {"city": StringType()}, {"lon": DoubleType(), "lat": DoubleType()}
)
METRIC_NAMES = _schema({"dim": LongType(), "metric_name": StringType()}, {})
