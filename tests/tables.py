"""Small crash tables built row by row for unit tests.

The rows are made up for the tests; every column not given is NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEYS = {"CRASH_ID", "UNIT_NBR", "PRSN_NBR"}
COLUMNS = {
    "units": (
        "CRASH_ID", "UNIT_NBR", "UNIT_DESC_ID", "VIN", "VEH_MOD_YEAR", "VEH_MAKE_ID", "VEH_MOD_ID",
        "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "VEH_HNR_FL", "OWNR_ZIP", "FIN_RESP_TYPE_ID",
        "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "TOT_INJRY_CNT",
        "DEATH_CNT",
    ),
    "primary_person": (
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_AGE", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID",
        "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "PRSN_REST_ID", "PRSN_ALC_RSLT_ID",
        "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_LIC_CLS_ID", "DRVR_ZIP", "TOT_INJRY_CNT", "DEATH_CNT",
    ),
    "charges": ("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR"),
    "damages": ("CRASH_ID", "DAMAGED_PROPERTY"),
    "endorsements": ("CRASH_ID", "UNIT_NBR", "DRVR_LIC_ENDORS_ID"),
    "restrictions": ("CRASH_ID", "UNIT_NBR", "DRVR_LIC_RESTRIC_ID"),
}


def schema(table: str) -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.LongType() if c in KEYS else T.StringType()) for c in COLUMNS[table]]
    )


def table(spark, name: str, rows: list[dict]):
    cols = COLUMNS[name]
    unknown = {k for r in rows for k in r} - set(cols)
    assert not unknown, unknown
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, schema(name))
