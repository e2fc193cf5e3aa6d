"""The ten fixed questions of the crash-analysis batch.

Each function takes the input DataFrames and returns a small lazy DataFrame. The fixed
choices of each question (gender, licence spellings, thresholds, k) are keyword arguments
whose defaults give the standard answers.

Questions over "pairs" count the rows of ``units`` inner-joined to ``primary_person`` on
``CRASH_ID`` -- every vehicle with every person of its crash, repeated rows multiplying.
They are computed with :mod:`crashlens.operators.pairs`, which sums per-crash count
products instead of materialising the join. Rankings break ties by key ascending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.values import above_zero, is_integer_text, whole_number
from crashlens.operators.pairs import KEY, crash_counts, joined_row_counts
from crashlens.operators.ranking import leader_per_group, top_k

# Body styles and ethnicities that name no real group (note the two spaces before the bracket).
PLACEHOLDER_STYLES = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")
PLACEHOLDER_ETHNICITIES = ("NA", "UNKNOWN", "OTHER")
# Body styles counted as cars.
CAR_STYLES = ("PASSENGER CAR, 4-DOOR", "PASSENGER CAR, 2-DOOR", "SPORT UTILITY VEHICLE")
# Damage-scale labels that are not a damage rating.
NON_RATINGS = ("NA", "NO DAMAGE", "INVALID VALUE")
# Licence types of the hit-and-run question: its standard answer matches DRIVER_LICENSE with
# an underscore, which leaves ordinary licences out; the speeding question uses a space.
HIT_AND_RUN_LICENCES = ("DRIVER_LICENSE", "COMMERCIAL DRIVER LIC.")
SPEEDING_LICENCES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

QUESTIONS = (
    "multi_fatality_crashes",
    "two_wheeler_units",
    "fatal_no_airbag_makes",
    "licensed_hit_and_run_vehicles",
    "leading_non_female_state",
    "makes_by_casualties",
    "leading_ethnicity_by_style",
    "alcohol_zip_codes",
    "insured_severe_damage_crashes",
    "speeding_makes",
)


def multi_fatality_crashes(persons: DataFrame, gender: str = "MALE", more_than: int = 2) -> DataFrame:
    """Crashes whose persons of ``gender`` with deaths above 0 add up to more than ``more_than``."""
    deaths = whole_number("DEATH_CNT")
    per_crash = (
        persons.where((F.col("PRSN_GNDR_ID") == gender) & (deaths > 0))
        .groupBy("CRASH_ID")
        .agg(F.sum(deaths).alias("deaths"))
    )
    return per_crash.where(F.col("deaths") > more_than).agg(F.count(F.lit(1)).alias("crash_count"))


def two_wheeler_units(units: DataFrame, text: str = "MOTORCYCLE") -> DataFrame:
    """Unit rows (not crashes) whose body style contains ``text``, case-sensitive."""
    return units.agg(F.count_if(F.col("VEH_BODY_STYL_ID").contains(text)).alias("unit_count"))


def fatal_no_airbag_makes(
    units: DataFrame,
    persons: DataFrame,
    k: int = 5,
    airbag: str = "NOT DEPLOYED",
    pair_key: Sequence[str] = KEY,
) -> DataFrame:
    """Top ``k`` makes by pairs whose person died with the airbag ``airbag``; makes NA/NULL dropped.

    ``pair_key`` decides which persons a vehicle pairs with: every person of its crash
    (``CRASH_ID``, the standard answer) or only its own (``CRASH_ID, UNIT_NBR``).
    """
    dead = crash_counts(persons, where=above_zero("DEATH_CNT") & (F.col("PRSN_AIRBAG_ID") == airbag), key=pair_key)
    makes = crash_counts(units, by=["VEH_MAKE_ID"], where=F.col("VEH_MAKE_ID") != "NA", key=pair_key)
    return _leading_makes(joined_row_counts([makes, dead], by=["VEH_MAKE_ID"], key=pair_key), k)


def licensed_hit_and_run_vehicles(
    units: DataFrame, persons: DataFrame, licence_types: Sequence[str] = HIT_AND_RUN_LICENCES
) -> DataFrame:
    """Distinct VINs of hit-and-run units in crashes where a person holds one of ``licence_types``.

    All NULL VINs together count as one value, as ``SELECT DISTINCT`` treats them.
    """
    licensed = persons.where(F.col("DRVR_LIC_TYPE_ID").isin(*licence_types)).select("CRASH_ID").distinct()
    vins = (
        units.where(F.col("VEH_HNR_FL") == "Y")
        .select("CRASH_ID", "VIN")
        .distinct()
        .join(licensed, "CRASH_ID", "left_semi")
        .select("VIN")
        .distinct()
    )
    return vins.agg(F.count(F.lit(1)).alias("vehicle_count"))


def leading_non_female_state(
    units: DataFrame, persons: DataFrame, excluded: str = "FEMALE", pair_key: Sequence[str] = KEY
) -> DataFrame:
    """The plate state with most pairs whose person's gender is recorded and not ``excluded``.

    NULL and NA states are ordinary groups; ties go to the smallest state, NULL last.
    No row when no pair qualifies. ``pair_key`` as in :func:`fatal_no_airbag_makes`.
    """
    people = crash_counts(persons, where=F.col("PRSN_GNDR_ID") != excluded, key=pair_key)
    states = crash_counts(units, by=["VEH_LIC_STATE_ID"], key=pair_key)
    return _leading_state(joined_row_counts([states, people], by=["VEH_LIC_STATE_ID"], key=pair_key))


def makes_by_casualties(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes ranked ``first`` to ``last`` by deaths plus injuries summed over their unit rows.

    A row whose either count has no value adds nothing (no substitution by 0); a make with
    no summable row has a NULL total and ranks last.
    """
    casualties = whole_number("DEATH_CNT") + whole_number("TOT_INJRY_CNT")
    totals = (
        units.where(F.col("VEH_MAKE_ID") != "NA")
        .groupBy("VEH_MAKE_ID")
        .agg(F.sum(casualties).alias("casualties"))
    )
    return _makes_by_total(totals, first, last)


def leading_ethnicity_by_style(
    units: DataFrame,
    persons: DataFrame,
    skip_styles: Sequence[str] = PLACEHOLDER_STYLES,
    skip_ethnicities: Sequence[str] = PLACEHOLDER_ETHNICITIES,
    pair_key: Sequence[str] = KEY,
) -> DataFrame:
    """For each body style, the ethnicity with most pairs (ties to the smallest ethnicity).

    ``pair_key`` as in :func:`fatal_no_airbag_makes`.
    """
    style, eth = F.col("VEH_BODY_STYL_ID"), F.col("PRSN_ETHNICITY_ID")
    styles = crash_counts(
        units, by=["VEH_BODY_STYL_ID"], where=style.isNotNull() & ~style.isin(*skip_styles), key=pair_key
    )
    groups = crash_counts(
        persons, by=["PRSN_ETHNICITY_ID"], where=eth.isNotNull() & ~eth.isin(*skip_ethnicities), key=pair_key
    )
    counts = joined_row_counts([styles, groups], by=["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"], key=pair_key)
    leaders = leader_per_group(
        counts, ["VEH_BODY_STYL_ID"], [F.col("match_count").desc(), F.col("PRSN_ETHNICITY_ID").asc()]
    )
    return leaders.select(
        F.col("VEH_BODY_STYL_ID").alias("body_style"),
        F.col("PRSN_ETHNICITY_ID").alias("ethnicity"),
        "match_count",
    )


def alcohol_zip_codes(
    units: DataFrame,
    persons: DataFrame,
    k: int = 5,
    car_styles: Sequence[str] = CAR_STYLES,
    factor_text: str = "ALCOHOL",
    positive: str = "Positive",
    pair_key: Sequence[str] = KEY,
) -> DataFrame:
    """Top ``k`` driver ZIPs by pairs of a car and a person where alcohol is involved.

    A pair qualifies when the unit cites ``factor_text`` in either contributing factor or
    the person's result is exactly ``positive``. Per crash, car units split into those that
    cite alcohol (``a``) and the rest (``c - a``); persons per ZIP into all (``p``) and
    positive (``q``). Qualifying pairs of a ZIP in a crash are ``a * p + (c - a) * q``.
    ``pair_key`` as in :func:`fatal_no_airbag_makes`.
    """
    cites = F.coalesce(F.col("CONTRIB_FACTR_1_ID").contains(factor_text), F.lit(False)) | F.coalesce(
        F.col("CONTRIB_FACTR_2_ID").contains(factor_text), F.lit(False)
    )
    cars = (
        units.where(F.col("VEH_BODY_STYL_ID").isin(*car_styles))
        .groupBy(*pair_key)
        .agg(F.count(F.lit(1)).alias("cars"), F.count_if(cites).alias("alcohol_cars"))
    )
    drivers = (
        persons.where(F.col("DRVR_ZIP").isNotNull())
        .groupBy(*pair_key, "DRVR_ZIP")
        .agg(F.count(F.lit(1)).alias("people"), F.count_if(F.col("PRSN_ALC_RSLT_ID") == positive).alias("positives"))
    )
    pairs = F.col("alcohol_cars") * F.col("people") + (F.col("cars") - F.col("alcohol_cars")) * F.col("positives")
    counts = (
        cars.join(drivers, list(pair_key))
        .groupBy("DRVR_ZIP")
        .agg(F.sum(pairs).cast("bigint").alias("match_count"))
        .where(F.col("match_count") > 0)
    )
    ranked = top_k(counts, [F.col("match_count").desc(), F.col("DRVR_ZIP").asc()], k)
    return ranked.select("rank", F.col("DRVR_ZIP").alias("zip"), "match_count")


def severe_damage(col: str, threshold: str = "DAMAGED 4", non_ratings: Sequence[str] = NON_RATINGS):
    """True when the label sorts after ``threshold`` as text and is not a non-rating.

    Text order makes ``DAMAGED 10`` fail and unlisted labels such as ``UNKNOWN`` pass.
    """
    c = F.col(col)
    return (c > F.lit(threshold)) & ~c.isin(*non_ratings)


def insured_severe_damage_crashes(
    damages: DataFrame,
    units: DataFrame,
    no_damage: str = "NONE",
    insurance: str = "PROOF OF LIABILITY INSURANCE",
) -> DataFrame:
    """Crashes with a ``no_damage`` property row and an insured, badly damaged unit."""
    insured = (
        units.where(
            (F.col("FIN_RESP_TYPE_ID") == insurance)
            & (severe_damage("VEH_DMAG_SCL_1_ID") | severe_damage("VEH_DMAG_SCL_2_ID"))
        )
        .select("CRASH_ID")
        .distinct()
    )
    nothing_damaged = damages.where(F.col("DAMAGED_PROPERTY") == no_damage).select("CRASH_ID").distinct()
    return insured.join(nothing_damaged, "CRASH_ID", "left_semi").agg(F.count(F.lit(1)).alias("crash_count"))


def commonest_states_and_colours(
    units: DataFrame, n_states: int, n_colours: int
) -> tuple[DataFrame, DataFrame]:
    """The commonest plate states (not integers) and colours (not NA or NULL).

    Both lists come from one count of units per (state, colour), a table bounded by the two
    code lists, so ``units`` is scanned once for both. Each list is ``limit``-bounded.
    """
    pairs = units.groupBy("VEH_LIC_STATE_ID", "VEH_COLOR_ID").agg(F.count(F.lit(1)).alias("_n"))
    return _commonest(pairs, n_states, n_colours)


def _commonest(pairs: DataFrame, n_states: int, n_colours: int) -> tuple[DataFrame, DataFrame]:
    state, colour = F.col("VEH_LIC_STATE_ID"), F.col("VEH_COLOR_ID")

    def top(col: Column, keep: Column, k: int) -> DataFrame:
        counts = pairs.groupBy(col).agg(F.sum(F.when(keep, F.col("_n"))).alias("_k"))
        return counts.where(F.col("_k").isNotNull()).orderBy(F.col("_k").desc(), col.asc_nulls_last()).limit(k).select(col)

    return top(state, ~is_integer_text(state), n_states), top(colour, colour != "NA", n_colours)


def speeding_makes(
    charges: DataFrame,
    persons: DataFrame,
    units: DataFrame,
    k: int = 5,
    n_states: int = 25,
    n_colours: int = 10,
    charge_text: str = "SPEED",
    licence_types: Sequence[str] = SPEEDING_LICENCES,
) -> DataFrame:
    """Top ``k`` makes by charge x person x unit rows of one crash where the charge
    contains ``charge_text``, the person holds one of ``licence_types``, and the unit's
    colour and plate state are among the commonest (over all unit rows).

    States that read as integers are not states; NULL may take a place among the
    commonest states but never matches. Makes NA and NULL are ranked like any other.
    """
    states, colours = commonest_states_and_colours(units, n_states, n_colours)
    sides = [
        crash_counts(_of_codes(units, states, colours), by=["VEH_MAKE_ID"]),
        crash_counts(charges, where=F.col("CHARGE").contains(charge_text)),
        crash_counts(persons, where=F.col("DRVR_LIC_TYPE_ID").isin(*licence_types)),
    ]
    return _leading_makes(joined_row_counts(sides, by=["VEH_MAKE_ID"]), k)


def _of_codes(rows: DataFrame, states: DataFrame, colours: DataFrame) -> DataFrame:
    """The rows of listed states and colours; both lists are bounded by a ``limit``."""
    of_state = rows.join(F.broadcast(states), "VEH_LIC_STATE_ID", "left_semi")
    return of_state.join(F.broadcast(colours), "VEH_COLOR_ID", "left_semi")


def _leading_makes(counts: DataFrame, k: int) -> DataFrame:
    ranked = top_k(counts, [F.col("match_count").desc(), F.col("VEH_MAKE_ID").asc_nulls_last()], k)
    return ranked.select("rank", F.col("VEH_MAKE_ID").alias("make"), "match_count")


def _leading_state(counts: DataFrame) -> DataFrame:
    ranked = top_k(counts, [F.col("match_count").desc(), F.col("VEH_LIC_STATE_ID").asc_nulls_last()], 1)
    return ranked.select(F.col("VEH_LIC_STATE_ID").alias("state"), "match_count")


def _makes_by_total(totals: DataFrame, first: int, last: int) -> DataFrame:
    ranked = top_k(totals, [F.col("casualties").desc_nulls_last(), F.col("VEH_MAKE_ID").asc()], last, first_rank=first)
    return ranked.select("rank", F.col("VEH_MAKE_ID").alias("make"), "casualties")


def person_tally(persons: DataFrame) -> DataFrame:
    """What several questions ask of the persons of a crash, in one row per crash."""
    deaths, licence = whole_number("DEATH_CNT"), F.col("DRVR_LIC_TYPE_ID")
    return persons.groupBy("CRASH_ID").agg(
        F.sum(F.when((F.col("PRSN_GNDR_ID") == "MALE") & (deaths > 0), deaths)).alias("male_deaths"),
        F.count_if((deaths > 0) & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")).alias("dead"),
        F.count_if(F.col("PRSN_GNDR_ID") != "FEMALE").alias("not_female"),
        F.count_if(licence.isin(*HIT_AND_RUN_LICENCES)).alias("hit_and_run_licences"),
        F.count_if(licence.isin(*SPEEDING_LICENCES)).alias("speeding_licences"),
    )


def code_tally(units: DataFrame, people: DataFrame, charges: DataFrame) -> DataFrame:
    """Units, casualties and pairs for each combination of make, style, state and colour that occurs.

    Units are counted per crash before they meet ``people`` of :func:`person_tally`, so a hot
    crash is a row per combination. The result is bounded by the code lists, not the crashes.
    """
    codes = ["VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_LIC_STATE_ID", "VEH_COLOR_ID"]
    casualties = whole_number("DEATH_CNT") + whole_number("TOT_INJRY_CNT")
    per_crash = units.groupBy("CRASH_ID", *codes).agg(F.count(F.lit(1)).alias("n"), F.sum(casualties).alias("casualties"))
    speeding = crash_counts(charges, where=F.col("CHARGE").contains("SPEED"), name="speeding")
    met = per_crash.join(people, "CRASH_ID", "left").join(speeding, "CRASH_ID", "left")
    n = F.col("n")
    return met.groupBy(*codes).agg(
        F.sum(n).alias("n"),
        F.sum("casualties").alias("casualties"),
        F.sum(n * F.col("dead")).alias("dead_pairs"),
        F.sum(n * F.col("not_female")).alias("not_female_pairs"),
        F.sum(n * F.col("speeding_licences") * F.col("speeding")).alias("speeding_rows"),
    )


def all_answers(tables) -> dict[str, DataFrame]:
    """The ten standard answers, keyed by question name, from a mapping of input tables.

    Persons are read three times and units five times for all ten: most questions are
    answered from two stored tallies, one row per crash and one per combination of codes.
    """
    u, p, c, d = tables["units"], tables["primary_person"], tables["charges"], tables["damages"]
    people = person_tally(p).checkpoint()
    codes = code_tally(u, people, c).checkpoint()

    def matches(rows: DataFrame, by: str, pairs: str) -> DataFrame:
        counts = rows.groupBy(by).agg(F.sum(pairs).cast("bigint").alias("match_count"))
        return counts.where("match_count > 0")

    named = codes.where(F.col("VEH_MAKE_ID") != "NA")
    two_wheelers = F.sum(F.when(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE"), F.col("n")))
    licensed = people.where("hit_and_run_licences > 0").select("CRASH_ID", F.lit(HIT_AND_RUN_LICENCES[0]).alias("DRVR_LIC_TYPE_ID"))
    states, colours = _commonest(codes.groupBy("VEH_LIC_STATE_ID", "VEH_COLOR_ID").agg(F.sum("n").alias("_n")), 25, 10)
    return {
        "multi_fatality_crashes": people.agg(F.count_if(F.col("male_deaths") > 2).alias("crash_count")),
        "two_wheeler_units": codes.agg(F.coalesce(two_wheelers, F.lit(0)).cast("bigint").alias("unit_count")),
        "fatal_no_airbag_makes": _leading_makes(matches(named, "VEH_MAKE_ID", "dead_pairs"), 5),
        "licensed_hit_and_run_vehicles": licensed_hit_and_run_vehicles(u, licensed),
        "leading_non_female_state": _leading_state(matches(codes, "VEH_LIC_STATE_ID", "not_female_pairs")),
        "makes_by_casualties": _makes_by_total(named.groupBy("VEH_MAKE_ID").agg(F.sum("casualties").alias("casualties")), 3, 5),
        "leading_ethnicity_by_style": leading_ethnicity_by_style(u, p),
        "alcohol_zip_codes": alcohol_zip_codes(u, p),
        "insured_severe_damage_crashes": insured_severe_damage_crashes(d, u),
        "speeding_makes": _leading_makes(matches(_of_codes(codes, states, colours), "VEH_MAKE_ID", "speeding_rows"), 5),
    }


# Reference SQL (DuckDB dialect, tables as views under their own names) stating each answer
# as the plain many-to-many join; the tests compare the Spark plans above with it.
_NUM = r"TRY_CAST(NULLIF(regexp_extract({0}, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT)"

MULTI_FATALITY_CRASHES_SQL = f"""
SELECT count(*)::BIGINT AS crash_count FROM (
  SELECT CRASH_ID FROM primary_person
  WHERE PRSN_GNDR_ID = 'MALE' AND {_NUM.format('DEATH_CNT')} > 0
  GROUP BY CRASH_ID HAVING sum({_NUM.format('DEATH_CNT')}) > 2)
"""

TWO_WHEELER_UNITS_SQL = """
SELECT count(*)::BIGINT AS unit_count FROM units WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%'
"""

FATAL_NO_AIRBAG_MAKES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY match_count DESC, make) AS INT) AS rank, make, match_count
FROM (SELECT u.VEH_MAKE_ID AS make, count(*)::BIGINT AS match_count
      FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
      WHERE {_NUM.format('p.DEATH_CNT')} > 0 AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
        AND u.VEH_MAKE_ID <> 'NA'
      GROUP BY u.VEH_MAKE_ID)
ORDER BY match_count DESC, make LIMIT 5
"""

LICENSED_HIT_AND_RUN_VEHICLES_SQL = """
SELECT count(*)::BIGINT AS vehicle_count FROM (
  SELECT DISTINCT u.VIN FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
  WHERE u.VEH_HNR_FL = 'Y' AND p.DRVR_LIC_TYPE_ID IN ('DRIVER_LICENSE', 'COMMERCIAL DRIVER LIC.'))
"""

LEADING_NON_FEMALE_STATE_SQL = """
SELECT u.VEH_LIC_STATE_ID AS state, count(*)::BIGINT AS match_count
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
WHERE p.PRSN_GNDR_ID IS NOT NULL AND p.PRSN_GNDR_ID <> 'FEMALE'
GROUP BY u.VEH_LIC_STATE_ID
ORDER BY match_count DESC, state ASC NULLS LAST LIMIT 1
"""

MAKES_BY_CASUALTIES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY casualties DESC NULLS LAST, make) AS INT) AS rank, make, casualties
  FROM (SELECT VEH_MAKE_ID AS make,
               sum({_NUM.format('DEATH_CNT')} + {_NUM.format('TOT_INJRY_CNT')})::BIGINT AS casualties
        FROM units WHERE VEH_MAKE_ID <> 'NA' GROUP BY VEH_MAKE_ID))
WHERE rank BETWEEN 3 AND 5
"""

LEADING_ETHNICITY_BY_STYLE_SQL = """
SELECT body_style, ethnicity, match_count FROM (
  SELECT body_style, ethnicity, match_count,
         row_number() OVER (PARTITION BY body_style ORDER BY match_count DESC, ethnicity) AS rn
  FROM (SELECT u.VEH_BODY_STYL_ID AS body_style, p.PRSN_ETHNICITY_ID AS ethnicity, count(*)::BIGINT AS match_count
        FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
        WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
          AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN', 'OTHER')
        GROUP BY 1, 2))
WHERE rn = 1
"""

ALCOHOL_ZIP_CODES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY match_count DESC, zip) AS INT) AS rank, zip, match_count
FROM (SELECT p.DRVR_ZIP AS zip, count(*)::BIGINT AS match_count
      FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
      WHERE p.DRVR_ZIP IS NOT NULL
        AND u.VEH_BODY_STYL_ID IN ('PASSENGER CAR, 4-DOOR', 'PASSENGER CAR, 2-DOOR', 'SPORT UTILITY VEHICLE')
        AND (u.CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR u.CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%'
             OR p.PRSN_ALC_RSLT_ID = 'Positive')
      GROUP BY p.DRVR_ZIP)
ORDER BY match_count DESC, zip LIMIT 5
"""

INSURED_SEVERE_DAMAGE_CRASHES_SQL = """
SELECT count(DISTINCT u.CRASH_ID)::BIGINT AS crash_count
FROM units u JOIN damages d ON u.CRASH_ID = d.CRASH_ID
WHERE d.DAMAGED_PROPERTY = 'NONE' AND u.FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
  AND ((u.VEH_DMAG_SCL_1_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
    OR (u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')))
"""

SPEEDING_MAKES_SQL = r"""
WITH states AS (
  SELECT VEH_LIC_STATE_ID AS s FROM units
  WHERE NOT coalesce(regexp_matches(VEH_LIC_STATE_ID, '^\s*-?[0-9]+\s*$'), false)
  GROUP BY 1 ORDER BY count(*) DESC, s ASC NULLS LAST LIMIT 25),
colours AS (
  SELECT VEH_COLOR_ID AS c FROM units WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY 1 ORDER BY count(*) DESC, c ASC NULLS LAST LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY match_count DESC, make ASC NULLS LAST) AS INT) AS rank, make, match_count
FROM (SELECT u.VEH_MAKE_ID AS make, count(*)::BIGINT AS match_count
      FROM charges c JOIN primary_person p ON c.CRASH_ID = p.CRASH_ID
                     JOIN units u ON u.CRASH_ID = c.CRASH_ID
      WHERE c.CHARGE LIKE '%SPEED%'
        AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
        AND u.VEH_COLOR_ID IN (SELECT c FROM colours)
        AND u.VEH_LIC_STATE_ID IN (SELECT s FROM states WHERE s IS NOT NULL)
      GROUP BY u.VEH_MAKE_ID)
ORDER BY match_count DESC, make ASC NULLS LAST LIMIT 5
"""

OWN_UNIT_FATAL_NO_AIRBAG_MAKES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY match_count DESC, make) AS INT) AS rank, make, match_count
FROM (SELECT u.VEH_MAKE_ID AS make, count(*)::BIGINT AS match_count
      FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
      WHERE {_NUM.format('p.DEATH_CNT')} > 0 AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
        AND u.VEH_MAKE_ID <> 'NA'
      GROUP BY u.VEH_MAKE_ID)
ORDER BY match_count DESC, make LIMIT 5
"""

OWN_UNIT_LEADING_ETHNICITY_BY_STYLE_SQL = """
SELECT body_style, ethnicity, match_count FROM (
  SELECT body_style, ethnicity, match_count,
         row_number() OVER (PARTITION BY body_style ORDER BY match_count DESC, ethnicity) AS rn
  FROM (SELECT u.VEH_BODY_STYL_ID AS body_style, p.PRSN_ETHNICITY_ID AS ethnicity, count(*)::BIGINT AS match_count
        FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
        WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
          AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN', 'OTHER')
        GROUP BY 1, 2))
WHERE rn = 1
"""
