"""Hand-built cases pinning the semantics of the ten fixed questions (rows made up)."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.plans import fixed_questions as fq
from crashlens.plans.report import analysis_report
from tests.tables import table


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0]


def test_more_than_two_male_deaths(spark):
    p = table(spark, "primary_person", [
        {"CRASH_ID": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "3"},
        {"CRASH_ID": 2, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "2"},
        {"CRASH_ID": 3, "PRSN_NBR": 1, "PRSN_GNDR_ID": "FEMALE", "DEATH_CNT": "3"},
        {"CRASH_ID": 4, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": " 2"},
        {"CRASH_ID": 4, "PRSN_NBR": 2, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "NA"},
        {"CRASH_ID": 4, "PRSN_NBR": 3, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "1.0"},
    ])
    assert one(fq.multi_fatality_crashes(p)) == 1


def test_junk_count_is_ignored_with_ansi_off(spark):
    p = table(spark, "primary_person", [
        {"CRASH_ID": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "3"},
        {"CRASH_ID": 1, "PRSN_NBR": 2, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "NA"},
    ])
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert one(fq.multi_fatality_crashes(p)) == 1
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert one(fq.multi_fatality_crashes(p)) == 1


def test_two_wheelers_count_units(spark):
    u = table(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "MOTORCYCLE"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_BODY_STYL_ID": "POLICE MOTORCYCLE"},
        {"CRASH_ID": 1, "UNIT_NBR": 3, "VEH_BODY_STYL_ID": "motorcycle"},
        {"CRASH_ID": 1, "UNIT_NBR": 4},
    ])
    assert one(fq.two_wheeler_units(u)) == 2
    assert one(fq.two_wheeler_units(u.limit(0))) == 0


def test_pairs_fan_out_and_sentinel_make(spark):
    u = table(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_MAKE_ID": "X"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_MAKE_ID": "Y"},
        {"CRASH_ID": 1, "UNIT_NBR": 3, "VEH_MAKE_ID": "NA"},
        {"CRASH_ID": 1, "UNIT_NBR": 4},
    ])
    p = table(spark, "primary_person", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "DEATH_CNT": "1", "PRSN_AIRBAG_ID": "NOT DEPLOYED"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "DEATH_CNT": "1", "PRSN_AIRBAG_ID": "NOT DEPLOYED"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 2, "DEATH_CNT": "1", "PRSN_AIRBAG_ID": "DEPLOYED"},
    ])
    got = [tuple(r) for r in fq.fatal_no_airbag_makes(u, p).orderBy("rank").collect()]
    assert got == [(1, "X", 2), (2, "Y", 2)]


def test_hit_and_run_licence_spelling_and_null_vins(spark):
    u = table(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_HNR_FL": "Y", "VIN": "V1"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_HNR_FL": "Y", "VIN": "V1"},
        {"CRASH_ID": 2, "UNIT_NBR": 2, "VEH_HNR_FL": "Y"},
        {"CRASH_ID": 2, "UNIT_NBR": 3, "VEH_HNR_FL": "Y"},
        {"CRASH_ID": 3, "UNIT_NBR": 1, "VEH_HNR_FL": "Y", "VIN": "V9"},
    ])
    p = table(spark, "primary_person", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_LIC_TYPE_ID": "COMMERCIAL DRIVER LIC."},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_LIC_TYPE_ID": "DRIVER_LICENSE"},
        {"CRASH_ID": 3, "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"},
    ])
    assert one(fq.licensed_hit_and_run_vehicles(u, p)) == 2


def test_mixed_gender_crash_counts_through_non_female(spark):
    u = table(spark, "units", [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_LIC_STATE_ID": "TX"}])
    p = table(spark, "primary_person", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": n, "PRSN_GNDR_ID": g}
        for n, g in enumerate(["MALE", "FEMALE", "UNKNOWN", None], start=1)
    ])
    assert [tuple(r) for r in fq.leading_non_female_state(u, p).collect()] == [("TX", 2)]
    assert fq.leading_non_female_state(u, p.where(F.col("PRSN_GNDR_ID") == "FEMALE")).count() == 0


def test_null_addend_and_short_ranking(spark):
    rows = [
        {"CRASH_ID": 1, "UNIT_NBR": i, "VEH_MAKE_ID": m, "DEATH_CNT": d, "TOT_INJRY_CNT": t}
        for i, (m, d, t) in enumerate(
            [("A", "1", "5"), ("B", "1", "3"), ("C", "0", "2"), ("D", None, "9"), ("D", "0", "1")], start=1
        )
    ]
    u = table(spark, "units", rows)
    got = [tuple(r) for r in fq.makes_by_casualties(u).orderBy("rank").collect()]
    assert got == [(3, "C", 2), (4, "D", 1)]
    assert fq.makes_by_casualties(u.where(F.col("VEH_MAKE_ID").isin("A", "B"))).count() == 0


def test_ethnicity_tie_goes_to_smallest(spark):
    u = table(spark, "units", [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "VAN"}])
    p = table(spark, "primary_person", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_ETHNICITY_ID": "WHITE"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 2, "PRSN_ETHNICITY_ID": "ASIAN"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 3, "PRSN_ETHNICITY_ID": "OTHER"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 4, "PRSN_ETHNICITY_ID": "OTHER"},
    ])
    assert [tuple(r) for r in fq.leading_ethnicity_by_style(u, p).collect()] == [("VAN", "ASIAN", 1)]


def test_alcohol_three_valued_or(spark):
    u = table(spark, "units", [{
        "CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "SPORT UTILITY VEHICLE",
        "CONTRIB_FACTR_1_ID": None, "CONTRIB_FACTR_2_ID": "NA",
    }])
    p = table(spark, "primary_person", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_ALC_RSLT_ID": "Positive", "DRVR_ZIP": "07001"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 2, "PRSN_ALC_RSLT_ID": "POSITIVE", "DRVR_ZIP": "07002"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 3, "PRSN_ALC_RSLT_ID": "Positive"},
    ])
    assert [tuple(r) for r in fq.alcohol_zip_codes(u, p).collect()] == [(1, "07001", 1)]


def test_damage_labels_compare_as_text(spark):
    labels = ["DAMAGED 4", "DAMAGED 5", "DAMAGED 10", "NO DAMAGE", "UNKNOWN", None]
    df = spark.createDataFrame([(x,) for x in labels], "VEH_DMAG_SCL_1_ID string")
    got = [r[0] for r in df.select(F.coalesce(fq.severe_damage("VEH_DMAG_SCL_1_ID"), F.lit(False))).collect()]
    assert got == [False, True, False, False, True, False]


def test_no_damage_needs_a_none_row(spark):
    insured = {"FIN_RESP_TYPE_ID": "PROOF OF LIABILITY INSURANCE", "VEH_DMAG_SCL_1_ID": "DAMAGED 6"}
    u = table(spark, "units", [{"CRASH_ID": 1, "UNIT_NBR": 1, **insured}, {"CRASH_ID": 2, "UNIT_NBR": 1, **insured}])
    d = table(spark, "damages", [
        {"CRASH_ID": 2, "DAMAGED_PROPERTY": "NONE"},
        {"CRASH_ID": 2, "DAMAGED_PROPERTY": "FENCE"},
    ])
    assert one(fq.insured_severe_damage_crashes(d, u)) == 1


def test_null_state_takes_a_place_but_never_matches(spark):
    units = []
    for i in range(25):
        units.append({"CRASH_ID": 100 + i, "UNIT_NBR": 1, "VEH_LIC_STATE_ID": f"S{i:02d}", "VEH_COLOR_ID": "RED",
                      "VEH_MAKE_ID": f"M{i:02d}"})
    units += [{"CRASH_ID": 999, "UNIT_NBR": n, "VEH_COLOR_ID": "BLUE"} for n in range(1, 40)]
    units.append({"CRASH_ID": 100, "UNIT_NBR": 2, "VEH_LIC_STATE_ID": "98", "VEH_COLOR_ID": "RED", "VEH_MAKE_ID": "Z"})
    u = table(spark, "units", units)
    c = table(spark, "charges", [{"CRASH_ID": 100 + i, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "SPEEDING"} for i in range(25)])
    p = table(spark, "primary_person", [
        {"CRASH_ID": 100 + i, "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"} for i in range(25)
    ])
    makes = {r["make"] for r in fq.speeding_makes(c, p, u, k=30).collect()}
    assert len(makes) == 24 and "M24" not in makes and "Z" not in makes


def test_sentinel_make_can_lead_speeding(spark):
    u = table(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_LIC_STATE_ID": "TX", "VEH_COLOR_ID": "RED", "VEH_MAKE_ID": "NA"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_LIC_STATE_ID": "TX", "VEH_COLOR_ID": "RED", "VEH_MAKE_ID": "NA"},
        {"CRASH_ID": 1, "UNIT_NBR": 3, "VEH_LIC_STATE_ID": "TX", "VEH_COLOR_ID": "RED", "VEH_MAKE_ID": "FORD"},
    ])
    c = table(spark, "charges", [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "UNSAFE SPEED"}])
    p = table(spark, "primary_person", [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"}])
    assert [tuple(r) for r in fq.speeding_makes(c, p, u).orderBy("rank").collect()] == [(1, "NA", 2), (2, "FORD", 1)]


def test_empty_inputs_give_zero_counts_and_empty_rankings(spark):
    tables = {n: table(spark, n, []) for n in ("units", "primary_person", "charges", "damages")}
    answers = fq.all_answers(tables)
    for name in ("multi_fatality_crashes", "two_wheeler_units", "licensed_hit_and_run_vehicles", "insured_severe_damage_crashes"):
        assert one(answers[name]) == 0
    for name in ("fatal_no_airbag_makes", "leading_non_female_state", "makes_by_casualties", "leading_ethnicity_by_style",
                 "alcohol_zip_codes", "speeding_makes"):
        assert answers[name].count() == 0
    assert analysis_report(answers).count() == 4


def test_answers_do_not_depend_on_partitioning(spark, data_root):
    folder = data_root / "sf0.001"
    u = spark.read.parquet(str(folder / "units.parquet"))
    p = spark.read.parquet(str(folder / "primary_person.parquet"))
    base = sorted(tuple(r) for r in fq.leading_ethnicity_by_style(u, p).collect())
    shuffled = sorted(tuple(r) for r in fq.leading_ethnicity_by_style(u.repartition(7), p.repartition(3, "PRSN_NBR")).collect())
    assert base == shuffled


def test_answer_values_keep_their_shapes(spark, data_root):
    from crashlens.plans.report import answer_values
    from crashlens.sources.tables import CrashTables

    t = CrashTables(spark, str(data_root / "sf0.001"))
    answers = fq.all_answers(t)
    values = {r["analysis"]: r for r in answer_values(answers).collect()}
    makes = [r["make"] for r in answers["fatal_no_airbag_makes"].orderBy("rank").collect()]
    assert values["fatal_no_airbag_makes"]["list_value"] == makes
    assert values["two_wheeler_units"]["count_value"] == one(answers["two_wheeler_units"])
    leaders = {r["body_style"]: r["ethnicity"] for r in answers["leading_ethnicity_by_style"].collect()}
    assert values["leading_ethnicity_by_style"]["map_value"] == leaders
    assert values["leading_non_female_state"]["text_value"] == answers["leading_non_female_state"].first()["state"]


def test_report_is_invariant_to_ansi_mode_and_partitioning(spark, data_root):
    from crashlens.plans.report import analysis_report
    from tests.conftest import rows_of

    folder = data_root / "odd" if (data_root / "odd").exists() else data_root / "sf0.001"
    names = ("units", "primary_person", "charges", "damages")
    tables = {n: spark.read.parquet(str(folder / f"{n}.parquet")) for n in names}
    base = rows_of(analysis_report(fq.all_answers(tables)))
    shuffled = {n: df.orderBy(F.rand(seed=3)).repartition(11) for n, df in tables.items()}
    assert rows_of(analysis_report(fq.all_answers(shuffled))) == base
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert rows_of(analysis_report(fq.all_answers(tables))) == base
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_pairs_by_own_unit(spark):
    from crashlens.operators.pairs import OWN_UNIT

    u = table(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_MAKE_ID": "X"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_MAKE_ID": "Y"},
    ])
    p = table(spark, "primary_person", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "DEATH_CNT": "1", "PRSN_AIRBAG_ID": "NOT DEPLOYED"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 2, "DEATH_CNT": "1", "PRSN_AIRBAG_ID": "NOT DEPLOYED"},
    ])
    crash_wide = [tuple(r) for r in fq.fatal_no_airbag_makes(u, p).orderBy("rank").collect()]
    own_unit = [tuple(r) for r in fq.fatal_no_airbag_makes(u, p, pair_key=OWN_UNIT).orderBy("rank").collect()]
    assert crash_wide == [(1, "X", 2), (2, "Y", 2)]
    assert own_unit == [(1, "X", 2)]


def test_answer_values_on_empty_inputs(spark):
    from crashlens.plans.report import answer_values

    tables = {n: table(spark, n, []) for n in ("units", "primary_person", "charges", "damages")}
    values = {r["analysis"]: tuple(r)[1:] for r in answer_values(fq.all_answers(tables)).collect()}
    assert values["two_wheeler_units"] == (0, None, None, None)
    assert values["fatal_no_airbag_makes"] == (None, None, [], None)
    assert values["leading_non_female_state"] == (None, None, None, None)
    assert values["leading_ethnicity_by_style"] == (None, None, None, {})
