"""Small input tables covering edge cases. All test data is synthetic, including the malformed lines.

The data is skewed: one parcel has a third of the sales and one city has a third of the parcels. The label depends
on living area and land use, so models have a signal to learn.
"""

import datetime as dt
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from parcelcast.sources.schemas import (
    ATTRIBUTES,
    DOUBLE_ATTRIBUTES,
    FLAG_ATTRIBUTES,
    REGION_ATTRIBUTES,
)

SEED = 7
N_PARCELS = 1_300
N_SALES = 2_400
PARCEL_IDS = np.concatenate([[-7, -3, 0], 5_000_000_000 + 7 * np.arange(N_PARCELS - 3)])
LAND_USES = [
    "0100",
    "100",
    "a",
    "B",
    " a",
    "",
    "0",
    "-999",
    "null",
    "é",
    "e\u0301",
    "Ａ",
    "\U0001f3e0",
    None,
]

SALE_LINES = [
    "parcelid,logerror,transactiondate",
    "",
    "1,0.5,2018-02-28",
    "1,0.5,2018-02-28",
    '"+2","-3.5e-2","2020-02-29"',
    'NA,"NaN",""',
    ",,",
    "-3,.5,2018-12-31",
    "9223372036854775807,5.,2018-01-01",
    "9223372036854775808,1,2018-01-01",
    "1.0,1,2018-01-01",
    " 4,1,2018-01-01",
    "P-4,oops,never",
    "4,1e999,2018-01-01",
    "4,Infinity,2018-01-01",
    "4,1d,2018-01-01",
    '4,"0,5",2018-01-01',
    "4,1,2018-02-30",
    "4,1,2018-2-3",
    "4,1,2018-02-03T00",
    "4,1,07/03/2018",
    "4,1",
    "4,1,2018-01-01,",
    '4,"1,2018-01-01',
    '4,"1"x,2018-01-01',
    '4,1"",2018-01-01',
    " ",
]


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build all ten input tables, keyed by table name."""
    rng = np.random.default_rng(SEED)
    areas, land_uses, signal = _make_features_and_signal(rng)
    snapshot_2016 = _make_snapshot(rng, areas, land_uses)
    snapshot_2017 = pa.concat_tables(
        [snapshot_2016.slice(20, 200), _make_snapshot(rng, areas, land_uses).slice(220)]
    )
    snapshot_2017 = snapshot_2017.set_column(
        1, "file_pos", pa.array(rng.permutation(len(snapshot_2017)) ** 3)
    )
    scoring_ids = np.append(PARCEL_IDS[10:-5], [11, 12])
    return {
        "properties_2016": snapshot_2016.slice(0, N_PARCELS - 30),
        "properties_2017": snapshot_2017,
        "transactions_2016": _make_sales(rng, 2016, signal),
        "transactions_2017": _make_sales(rng, 2017, signal),
        "scoring_template": pa.table(
            {
                "parcelid": scoring_ids,
                "file_pos": rng.permutation(len(scoring_ids)) * 3 - 50,
            }
        ),
        "property_lines": _make_lines_table(_make_property_lines()),
        "transaction_lines": _make_lines_table(
            {"a.csv": SALE_LINES, "b.csv": SALE_LINES[:2], "c.csv": SALE_LINES[::-1]}
        ),
        **_make_city_tables(),
    }


def write_edge_case_tables(data_dir: Path, **overrides: pa.Table) -> str:
    """Write the tables to ``data_dir`` as Parquet, replacing any named in ``overrides``, and return the path."""
    data_dir.mkdir(exist_ok=True)
    for name, table in {**make_edge_case_tables(), **overrides}.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def true_signal() -> dict[int, float]:
    """Return each parcel's noise-free label, which is the best possible prediction."""
    return dict(
        zip(
            PARCEL_IDS.tolist(),
            _make_features_and_signal(np.random.default_rng(SEED))[2],
        )
    )


def _make_features_and_signal(
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    areas = rng.integers(500, 4_000, N_PARCELS).astype(float)
    land_uses = rng.integers(len(LAND_USES), size=N_PARCELS)
    return (
        areas,
        land_uses,
        (areas - 2_250) / 20_000 + np.where(land_uses % 2, 0.03, -0.03),
    )


def _make_snapshot(
    rng: np.random.Generator, areas: np.ndarray, land_uses: np.ndarray
) -> pa.Table:
    n = N_PARCELS
    rank = rng.permutation(n)
    values = {name: rng.integers(0, 6, n).astype(float) for name in DOUBLE_ATTRIBUTES}
    values |= {name: rng.integers(1, 25, n) for name in REGION_ATTRIBUTES}
    structure_values, land_values = rng.integers(0, 400_000, (2, n)).astype(float)
    values |= {
        "calculatedfinishedsquarefeet": areas,
        "lotsizesquarefeet": rng.integers(0, 30, n) * 500.0,
        "structuretaxvaluedollarcnt": np.where(
            values["regionidcity"] == 2, 0, structure_values
        ),
        "landtaxvaluedollarcnt": land_values,
        "taxvaluedollarcnt": structure_values + land_values,
        "taxamount": np.round(
            (structure_values + land_values) / 80 + 30 * rng.standard_t(2, n), 2
        ),
        "yearbuilt": rng.integers(1900, 2016, n).astype(float),
        "latitude": 36_500_000 + 20_000.0 * rng.integers(0, 35, n),
        "longitude": -127_800_000 + 25_000.0 * rng.integers(0, 30, n),
        "censustractandblock": 70_110_000_000_000
        + 1_001 * values["fips"]
        + rng.integers(0, 50, n),
        "poolcnt": np.ones(n),
        "pooltypeid2": np.full(n, 0.1),
        "regionidcounty": values["regionidcounty"] % 3,
        "regionidcity": np.where(rng.random(n) < 1 / 3, 1, values["regionidcity"]),
    }
    missing_masks = {name: rng.random(n) < 0.08 for name in values}
    missing_masks["basementsqft"] = rank >= 10
    missing_masks["styletypeid"] = np.full(n, True)
    missing_masks["regionidneighborhood"] |= (rank > 200) & (rank < 900)
    for name in ("latitude", "regionidcity", "yearbuilt"):
        missing_masks[name] |= (rank < 4) | (rank > n - 60)

    columns = {"parcelid": PARCEL_IDS, "file_pos": rank**2 - 1_000}
    for name, column in values.items():
        nan_mask = (
            missing_masks[name] & (rank % 3 == 0)
            if name in DOUBLE_ATTRIBUTES
            else np.full(n, False)
        )
        with_nan = np.where(nan_mask, np.nan, column) if nan_mask.any() else column
        columns[name] = pa.array(with_nan, mask=missing_masks[name] & ~nan_mask)
    for name, choices in zip(FLAG_ATTRIBUTES, ([True, False, None], [True, None])):
        columns[name] = rng.choice(choices, n).tolist()
    columns["propertycountylandusecode"] = [LAND_USES[i] for i in land_uses]
    columns["propertyzoningdesc"] = rng.choice(
        ["R1", "r1", 'say "x", y', "z" * 3_500, "10", "9", None], n
    ).tolist()
    columns["taxdelinquencyflag"] = rng.choice(["Y", "y", None], n).tolist()
    return pa.table(columns)


def _make_sales(rng: np.random.Generator, year: int, signal: np.ndarray) -> pa.Table:
    n = N_SALES
    parcel_indices = np.where(
        rng.random(n) < 1 / 3, 500, rng.integers(N_PARCELS, size=n)
    )
    labels = np.round(signal[parcel_indices] + 0.01 * rng.standard_t(2, n), 4) + 0.0
    labels[:8] = [2, -2, 3.5, -4, math.nan, math.nan, 0.25, 0.25]
    dates = np.datetime64(dt.date(year, 1, 1)) + rng.integers(-10, 365, n)
    parcel_indices[7], dates[7] = parcel_indices[6], dates[6]
    dates[8:10] = [np.datetime64("2016-09-14"), np.datetime64("2016-09-15")]
    parcel_ids = np.where(rng.random(n) < 0.02, 11, PARCEL_IDS[parcel_indices])

    def add_nulls(values: np.ndarray) -> pa.Array:
        return pa.array(values, mask=(rng.random(n) < 0.02) & (np.arange(n) >= 10))

    columns = {
        "parcelid": add_nulls(parcel_ids),
        "logerror": add_nulls(labels),
        "transactiondate": add_nulls(dates),
    }
    return pa.table({"txn_id": rng.permutation(n), **columns})


def _make_property_lines() -> dict[str, list[str]]:
    def make_line(**overrides: str) -> str:
        fields = {
            "parcelid": "7",
            **dict.fromkeys(ATTRIBUTES, "1"),
            **dict.fromkeys(FLAG_ATTRIBUTES, "true"),
        }
        return ",".join({**fields, **overrides}.values())

    header = ",".join(["parcelid", *ATTRIBUTES])
    valid = [
        make_line(),
        make_line(
            bathroomcnt="2.5e0",
            hashottuborspa="FALSE",
            fireplaceflag="",
            styletypeid='"NA"',
        ),
        make_line(
            propertyzoningdesc='"a, ""b"" "',
            propertycountylandusecode=" 01 ",
            taxdelinquencyflag='""',
        ),
        make_line(propertyzoningdesc='"' + 'long "" text, ' * 2_000 + '"'),
    ]
    invalid = [
        make_line(parcelid=""),
        make_line(parcelid="P-7"),
        make_line(regionidzip="1.0"),
        make_line(taxamount='"1,200.5"'),
        make_line(fireplaceflag="yes"),
        make_line(propertyzoningdesc='"open'),
        make_line() + ",",
        make_line()[:40],
    ]
    return {
        "a.csv": [header, *valid, "", *invalid, header, *valid],
        "b.csv": [header, make_line(fips="")],
        "c.csv": [header],
    }


def _make_lines_table(lines_by_file: dict[str, list[str]]) -> pa.Table:
    """Build a table of raw lines in reverse order, with line IDs interleaved across files."""
    rows = [
        {"line_id": 10 * line_index + file_index, "file_name": name, "line_text": text}
        for file_index, (name, lines) in enumerate(lines_by_file.items())
        for line_index, text in enumerate(lines)
    ]
    return pa.Table.from_pylist(rows[::-1])


def _make_city_tables() -> dict[str, pa.Table]:
    metrics = [
        ("Aby", [1234567.891, -0.5, 0.125]),
        ("Aby", [1234567.891, -0.5, 0.125]),
        ("Aby", [0.005, None, -0.001, 9.0, 10.0]),
        ("aby", [1.0]),
        ("Blé", [math.nan, 2.675]),
        ("Ble\u0301", [3.0]),
        ("Corner", []),
        ("Far", None),
        ("Nowhere", [999.995, 0.375]),
        (None, [4.0]),
    ]
    coords = [("Aby", 10.0, 50.0), ("Blé", 30.01, 40.0), ("Corner", -10.0, 60.0)]
    coords += [("Far", 100.0, 0.0), ("Nowhere", None, 40.0)]
    names = {0: "Name", 1: "Rent", 2: "Pay", 3: "Rent", 5: "it's", 9: "Bus"}
    return {
        "city_metrics": pa.table(dict(zip(["city", "metrics"], zip(*metrics)))),
        "city_coords": pa.table(dict(zip(["city", "lon", "lat"], zip(*coords)))),
        "metric_names": pa.table(
            {"dim": list(names), "metric_name": list(names.values())}
        ),
    }
