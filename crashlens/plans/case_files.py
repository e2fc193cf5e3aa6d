"""One nested document per crash, for a case viewer or a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.rows import PERSON_KEY, UNIT_KEY, distinct_persons, distinct_units
from crashlens.operators.versions import latest_reports


def crash_case_files(crashes: DataFrame, units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame) -> DataFrame:
    """The current report of each crash with its vehicles, their persons, and their charges.

    Built from the inside out: charges are gathered by person, persons by vehicle, vehicles by
    crash. A person or vehicle that only a table further down names is listed with NULL
    fields. Lists are in ascending order, complete, and empty where there is nothing. Exact
    repeats count once; rows of crashes without a report are left out.
    """
    texts = charges.distinct().groupBy(*PERSON_KEY).agg(F.array_sort(F.collect_list("CHARGE")).alias("charges"))
    people = distinct_persons(persons, "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID").join(texts, list(PERSON_KEY), "full")
    none = F.array().cast("array<string>")
    person = F.struct("PRSN_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", F.coalesce("charges", none).alias("charges"))
    of_unit = people.groupBy(*UNIT_KEY).agg(F.array_sort(F.collect_list(person)).alias("persons"))

    vehicles = distinct_units(units, "VIN", "VEH_MAKE_ID", "VEH_BODY_STYL_ID").join(of_unit, list(UNIT_KEY), "full")
    nobody = F.array().cast(of_unit.schema["persons"].dataType)
    unit = F.struct("UNIT_NBR", "VIN", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", F.coalesce("persons", nobody).alias("persons"))
    of_crash = vehicles.groupBy("CRASH_ID").agg(F.array_sort(F.collect_list(unit)).alias("units"))
    property_of = damages.groupBy("CRASH_ID").agg(F.array_sort(F.collect_set("DAMAGED_PROPERTY")).alias("damaged_property"))

    cols = ["CRASH_TS", "CNTY_NAME", "CRASH_SEV_ID"]
    current = latest_reports(crashes.select("CRASH_ID", "RPT_VERSION", *cols), cols)
    met = current.join(property_of, "CRASH_ID", "left").join(of_crash, "CRASH_ID", "left")
    no_units = F.array().cast(of_crash.schema["units"].dataType)
    return met.select(
        "CRASH_ID", *cols, F.coalesce("damaged_property", none).alias("damaged_property"), F.coalesce("units", no_units).alias("units")
    )
