"""Runnable jobs: each takes a session and the folder holding the crash tables.

A job opens the tables it needs from ``<folder>/<table>.parquet`` and returns its answer as
a lazy DataFrame. Jobs that must persist data (batch outputs, models, de-duplicated
tables) write below the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans import crash_reports as cr
from crashlens.plans import fixed_questions as fq
from crashlens.plans import free_text as ft
from crashlens.plans import case_files, columns, counties, drivers, history, hotspots, models, networks, patterns, places, release
from crashlens.plans import licences as lc
from crashlens.plans import persons as pp
from crashlens.plans import quality as qa
from crashlens.plans import vehicles as vh
from crashlens.plans.profiles import crash_profiles
from crashlens.operators.pairs import OWN_UNIT
from crashlens.plans.report import analysis_report, run_fixed_questions
from crashlens.plans import report
from crashlens.session import job_folder
from crashlens.sources import county_packs, linked_store
from crashlens.sources.crash_store import crash_table, merge_reports
from crashlens.sources.tables import ALL_TABLES, BATCH_INPUTS, CrashTables, folder_paths, read_inputs, table_row_counts


def _tables(spark: SparkSession, folder: str) -> CrashTables:
    return CrashTables(spark, folder)


# --- the ten fixed questions -------------------------------------------------------------

def multi_fatality_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return fq.multi_fatality_crashes(_tables(spark, folder).primary_person)


def two_wheeler_units(spark: SparkSession, folder: str) -> DataFrame:
    return fq.two_wheeler_units(_tables(spark, folder).units)


def fatal_no_airbag_makes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return fq.fatal_no_airbag_makes(t.units, t.primary_person)


def licensed_hit_and_run_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return fq.licensed_hit_and_run_vehicles(t.units, t.primary_person)


def leading_non_female_state(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return fq.leading_non_female_state(t.units, t.primary_person)


def makes_by_casualties(spark: SparkSession, folder: str) -> DataFrame:
    return fq.makes_by_casualties(_tables(spark, folder).units)


def leading_ethnicity_by_style(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return fq.leading_ethnicity_by_style(t.units, t.primary_person)


def alcohol_zip_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return fq.alcohol_zip_codes(t.units, t.primary_person)


def insured_severe_damage_crashes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return fq.insured_severe_damage_crashes(t.damages, t.units)


def speeding_makes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return fq.speeding_makes(t.charges, t.primary_person, t.units)


def own_unit_fatal_no_airbag_makes(spark: SparkSession, folder: str) -> DataFrame:
    """Top five makes among vehicles whose own persons died with the airbag not deployed."""
    t = _tables(spark, folder)
    return fq.fatal_no_airbag_makes(t.units, t.primary_person, pair_key=OWN_UNIT)


def own_unit_leading_ethnicity_by_style(spark: SparkSession, folder: str) -> DataFrame:
    """For each body style, the leading ethnicity among each vehicle's own persons."""
    t = _tables(spark, folder)
    return fq.leading_ethnicity_by_style(t.units, t.primary_person, pair_key=OWN_UNIT)


def analysis_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return analysis_report(fq.all_answers(_tables(spark, folder)))


def fixed_questions_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch, writing Parquet answers below the shared folder."""
    out = job_folder(spark, "fixed_questions_batch")
    return run_fixed_questions(spark, folder_paths(folder, BATCH_INPUTS), out)


def load_crash_tables(spark: SparkSession, folder: str) -> DataFrame:
    return table_row_counts(read_inputs(spark, folder_paths(folder, BATCH_INPUTS)))


# --- other questions, by subject -----------------------------------------------------------


def casualties_by_county_month(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cr.casualties_by_county_month(t.crashes)


def crash_counts_by_hour_weekday(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cr.crash_counts_by_hour_weekday(t.crashes)


def crash_geo_grid_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cr.crash_geo_grid_counts(t.crashes)


def county_city_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cr.county_city_rollup(t.crashes)


def running_deaths_by_county(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cr.running_deaths_by_county(t.crashes)


def rolling_7day_crashes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cr.rolling_7day_crashes(t.crashes)


def month_over_month_change(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cr.month_over_month_change(t.crashes)


def report_latency_by_county(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cr.report_latency_by_county(t.crashes)


def severity_by_weather_light(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cr.severity_by_weather_light(t.crashes)


def fatal_share_by_speed_limit(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cr.fatal_share_by_speed_limit(t.crashes)


def alcohol_crashes_by_county_year(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cr.alcohol_crashes_by_county_year(t.units, t.crashes)


def units_per_crash_histogram(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return vh.units_per_crash_histogram(t.units)


def pileup_crashes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return vh.pileup_crashes(t.units, t.crashes)


def fatality_rate_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return vh.fatality_rate_by_body_style(t.units)


def hit_and_run_share_by_county(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return vh.hit_and_run_share_by_county(t.units, t.crashes)


def contributing_factor_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return vh.contributing_factor_ranking(t.units)


def repeat_vin_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return vh.repeat_vin_vehicles(t.units)


def vehicle_age_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return vh.vehicle_age_distribution(t.units, t.crashes)


def damage_scale_histogram(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return vh.damage_scale_histogram(t.units)


def make_state_cube(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return vh.make_state_cube(t.units)


def top_makes_per_state(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return vh.top_makes_per_state(t.units)


def make_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return vh.make_name_variants(t.units)


def approx_distinct_vins_by_make(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return vh.approx_distinct_vins_by_make(t.units)


def unit_sample_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return vh.unit_sample_by_body_style(t.units)


def injury_severity_by_gender_pivot(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return pp.injury_severity_by_gender_pivot(t.primary_person)


def alcohol_positive_rate_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return pp.alcohol_positive_rate_by_age_band(t.primary_person)


def helmet_use_motorcycle_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return pp.helmet_use_motorcycle_outcomes(t.primary_person)


def restraint_vs_injury_severity(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return pp.restraint_vs_injury_severity(t.primary_person)


def age_percentiles_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return pp.age_percentiles_by_severity(t.primary_person)


def approx_age_quantiles_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return pp.approx_age_quantiles_by_severity(t.primary_person)


def driver_zip_casualty_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return pp.driver_zip_casualty_ranking(t.primary_person)


def motorcycle_riders_without_m_class(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return pp.motorcycle_riders_without_m_class(t.primary_person)


def crash_severity_from_persons(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return pp.crash_severity_from_persons(t.crashes, t.primary_person)


def charge_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ft.charge_category_counts(t.charges)


def charge_text_frequency(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ft.charge_text_frequency(t.charges)


def approx_top_charge_texts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ft.approx_top_charge_texts(t.charges)


def speeding_charges_by_licence_state(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ft.speeding_charges_by_licence_state(t.charges, t.primary_person)


def charge_rate_by_contributing_factor(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ft.charge_rate_by_contributing_factor(t.units, t.charges)


def duplicate_citation_numbers(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ft.duplicate_citation_numbers(t.charges)


def property_damage_frequency(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ft.property_damage_frequency(t.damages)


def endorsement_mix_by_licence_type(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return lc.endorsement_mix_by_licence_type(t.endorsements, t.primary_person)


def restricted_drivers_in_fatal_crashes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return lc.restricted_drivers_in_fatal_crashes(t.restrictions, t.units)


def commercial_driver_endorsement_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return lc.commercial_driver_endorsement_gaps(t.primary_person, t.endorsements)


def crash_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return qa.crash_coverage(t.crashes, t.units, t.primary_person)


def referential_checks(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return qa.referential_checks(t.units, t.primary_person, t.charges)


def zip_code_validation(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return qa.zip_code_validation(t.primary_person, t.units)


def latest_crash_reports(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge the crash reports into the crash table in ``store`` and return its rows.

    Without a ``store`` the table is a new one below the shared folder."""
    store = store or job_folder(spark, "latest_crash_reports")
    merge_reports(_tables(spark, folder).crashes.select(*cr.REPORT_COLUMNS), store, new=True)
    return crash_table(spark, store).select(*cr.REPORT_COLUMNS, F.size("versions").alias("n_versions"))


def death_count_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return cr.death_count_restatements(_tables(spark, folder).crashes)


def top_charges_by_county(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ft.top_charges_by_county(t.charges, t.crashes)


def answer_values(spark: SparkSession, folder: str) -> DataFrame:
    return report.answer_values(fq.all_answers(_tables(spark, folder)))


def orphan_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return qa.orphan_child_rows(t.crashes, {name: t[name] for name in qa.CHILD_TABLES})


def dedupe_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicate all seven tables into a fresh folder below the shared folder."""
    t = _tables(spark, folder)
    tables = {name: t[name] for name in ("crashes",) + qa.CHILD_TABLES}
    return qa.dedupe_repeated_rows(spark, tables, job_folder(spark, "dedupe_repeated_rows"))


def quarantine_bad_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Split units, persons and crash reports into clean and quarantined tables."""
    t = _tables(spark, folder)
    tables = {name: t[name] for name in ("units", "primary_person", "crashes")}
    return qa.quarantine_bad_counts(spark, tables, job_folder(spark, "quarantine_bad_counts"))


def crash_profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the crash profile table below the shared folder and return it as stored."""
    t = _tables(spark, folder)
    path = job_folder(spark, "crash_profile_table")
    crash_profiles(t.crashes, t.units, t.primary_person, t.charges).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def shared_vin_crash_components(spark: SparkSession, folder: str) -> DataFrame:
    return networks.shared_vin_crash_components(_tables(spark, folder).units)


def crash_hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.crash_hotspot_clusters(_tables(spark, folder).crashes)


def fatality_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on crashes before 2023, save the pipeline below the shared folder, score 2023."""
    t = _tables(spark, folder)
    path = job_folder(spark, "fatality_risk_model") + "/model"
    return models.fatality_risk_model(t.units, t.primary_person, t.crashes, path)


def injury_severity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on even crash numbers, save the pipeline below the shared folder, score odd ones."""
    t = _tables(spark, folder)
    path = job_folder(spark, "injury_severity_model") + "/model"
    return models.injury_severity_model(t.primary_person, t.units, t.crashes, path)


# --- jobs over all tables, and their outputs -----------------------------------------------
# ``output`` names the folder to write to, which a rerun replaces. Without it, a new one below
# the shared folder is taken.

def linked_crash_store(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    t = _tables(spark, folder)
    return linked_store.linked_crash_store({name: t[name] for name in ALL_TABLES}, output or job_folder(spark, "linked_crash_store"))


def crash_case_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write one document per crash and return them as stored."""
    t = _tables(spark, folder)
    files = case_files.crash_case_files(t.crashes, t.units, t.primary_person, t.charges, t.damages)
    return _stored(files, output or job_folder(spark, "crash_case_files"))


def public_person_release(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the person records for publication and return them as stored."""
    t = _tables(spark, folder)
    return _stored(release.public_person_release(t.primary_person, t.crashes), output or job_folder(spark, "public_person_release"))


def crash_report_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the history of all crash reports and return it as stored."""
    return _stored(history.crash_report_history(_tables(spark, folder).crashes), output or job_folder(spark, "crash_report_history"))


def county_data_packs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    t = _tables(spark, folder)
    return county_packs.county_data_packs({name: t[name] for name in ALL_TABLES}, output or job_folder(spark, "county_data_packs"))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return columns.raw_column_profile({name: t[name] for name in ALL_TABLES})


def fatal_crash_patterns(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return patterns.fatal_crash_patterns(t.crashes, t.units)


def secondary_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return places.secondary_crashes(_tables(spark, folder).crashes)


def significant_hot_spots(spark: SparkSession, folder: str) -> DataFrame:
    return places.significant_hot_spots(_tables(spark, folder).crashes)


def county_crash_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return counties.county_crash_forecast(_tables(spark, folder).crashes)


def county_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return counties.county_level_shifts(_tables(spark, folder).crashes)


def adjusted_county_risk(spark: SparkSession, folder: str) -> DataFrame:
    return counties.adjusted_county_risk(_tables(spark, folder).crashes)


def ambulance_post_sites(spark: SparkSession, folder: str) -> DataFrame:
    return places.ambulance_post_sites(_tables(spark, folder).crashes)


def driver_fault_ratios(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return drivers.driver_fault_ratios(t.units, t.primary_person)
