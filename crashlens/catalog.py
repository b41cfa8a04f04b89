"""Named jobs: query name -> function of (spark, data_dir) returning a DataFrame."""

from __future__ import annotations

from crashlens.sources.tables import crash_tables_load_job
from crashlens.plans import analyses as A
from crashlens.plans import approx as X
from crashlens.plans import casualties as K
from crashlens.plans import current as C
from crashlens.plans import duplicates, factors, forecast, history, nearest, offenders, private_counts, rates
from crashlens.plans import release, roads, search_index, vehicles
from crashlens.plans import models as M
from crashlens.plans import narratives as N
from crashlens.plans import profiles as P
from crashlens.plans import report as R
from crashlens.plans import spatial as S
from crashlens.plans import trends as T
from crashlens.plans import variants as V

QUERIES = {
    "male_fatality_records": A.male_fatality_records_job,
    "two_wheeler_units": A.two_wheeler_units_job,
    "top_makes_fatal_no_airbag": A.top_makes_fatal_no_airbag_job,
    "licensed_hit_and_run": A.licensed_hit_and_run_job,
    "female_involvement_by_state": A.female_involvement_by_state_job,
    "makes_by_casualty_rank": A.makes_by_casualty_rank_job,
    "top_ethnicity_by_body_style": A.top_ethnicity_by_body_style_job,
    "top_alcohol_zips": A.top_alcohol_zips_job,
    "insured_severe_damage_crashes": A.insured_severe_damage_crashes_job,
    "top_speeding_makes": A.top_speeding_makes_job,
    "crashes_by_male_deaths": V.crashes_by_male_deaths_job,
    "top_makes_fatal_no_airbag_by_unit": V.top_makes_fatal_no_airbag_by_unit_job,
    "licensed_hit_and_run_units": V.licensed_hit_and_run_units_job,
    "states_without_females": V.states_without_females_job,
    "top_alcohol_zips_by_crash": V.top_alcohol_zips_by_crash_job,
    "insured_severe_damage_by_level": V.insured_severe_damage_by_level_job,
    "top_speeding_makes_by_unit": V.top_speeding_makes_by_unit_job,
    "fatal_driver_no_airbag_makes": V.fatal_driver_no_airbag_makes_job,
    "licensed_hit_and_run_drivers": V.licensed_hit_and_run_drivers_job,
    "speeding_charges_by_own_make": V.speeding_charges_by_own_make_job,
    "latest_unit_versions": C.latest_unit_versions_job,
    "latest_person_versions": C.latest_person_versions_job,
    "units_quarantine": C.units_quarantine_job,
    "person_quarantine": C.person_quarantine_job,
    "casualties_by_vehicle_age": K.casualties_by_vehicle_age_job,
    "injury_severity_by_age_band": K.injury_severity_by_age_band_job,
    "airbag_outcome_matrix": K.airbag_outcome_matrix_job,
    "charges_by_category": K.charges_by_category_job,
    "top3_makes_per_state": K.top3_makes_per_state_job,
    "damage_level_histogram": K.damage_level_histogram_job,
    "casualties_rollup_county_city": K.casualties_rollup_county_city_job,
    "deaths_pivot_body_style_by_year": K.deaths_pivot_body_style_by_year_job,
    "make_casualty_pareto": K.make_casualty_pareto_job,
    "crash_fact_table": K.crash_fact_table_job,
    "fatality_rate_by_body_style": K.fatality_rate_by_body_style_job,
    "uninsured_units_by_make": K.uninsured_units_by_make_job,
    "commercial_driver_endorsements": K.commercial_driver_endorsements_job,
    "restricted_driver_casualty_units": K.restricted_driver_casualty_units_job,
    "multi_unit_crash_profile": K.multi_unit_crash_profile_job,
    "sentinel_value_profile": P.sentinel_value_profile_job,
    "label_variant_audit": P.label_variant_audit_job,
    "plate_state_code_audit": P.plate_state_code_audit_job,
    "orphan_rows_report": P.orphan_rows_report_job,
    "exact_duplicate_report": P.exact_duplicate_report_job,
    "person_unit_orphans": P.person_unit_orphans_job,
    "speed_limit_fatality_share": T.speed_limit_fatality_share_job,
    "weather_fatality_share": T.weather_fatality_share_job,
    "alcohol_crashes_by_county": T.alcohol_crashes_by_county_job,
    "hit_and_run_by_hour": T.hit_and_run_by_hour_job,
    "severity_by_county_month": T.severity_by_county_month_job,
    "county_daily_anomalies": T.county_daily_anomalies_job,
    "daily_crashes_moving_average": T.daily_crashes_moving_average_job,
    "county_year_over_year": T.county_year_over_year_job,
    "reporting_delay_profile": T.reporting_delay_profile_job,
    "approx_reporting_delay_quantiles": X.approx_reporting_delay_quantiles_job,
    "approx_distinct_crashes_by_state": X.approx_distinct_crashes_by_state_job,
    "approx_top_makes": X.approx_top_makes_job,
    "approx_age_quantiles_by_severity": X.approx_age_quantiles_by_severity_job,
    "unit_sample": X.unit_sample_job,
    "narrative_term_counts": N.narrative_term_counts_job,
    "crash_narrative_search": N.crash_narrative_search_job,
    "grid_hotspot_counts": S.grid_hotspot_counts_job,
    "crash_hotspot_kmeans": S.crash_hotspot_kmeans_job,
    "secondary_crash_groups": S.secondary_crash_groups_job,
    "crash_report_run": R.crash_report_run_job,
    "report_summary": R.report_summary_job,
    "crash_tables_load": crash_tables_load_job,
    "unit_fatality_model": M.unit_fatality_model_job,
    "person_severity_model": M.person_severity_model_job,
    "units_daily_upsert": C.units_daily_upsert_job,
    "monthly_fatality_trend_by_county": T.monthly_fatality_trend_by_county_job,
    "driver_alcohol_by_age_band": K.driver_alcohol_by_age_band_job,
    "crash_chain_summary_by_county": S.crash_chain_summary_by_county_job,
    "repeat_offender_charges": K.repeat_offender_charges_job,
    "unit_version_history": history.unit_version_history_job,
    "crash_tables_by_month": history.crash_tables_by_month_job,
    "fatality_reporting_triangle": history.fatality_reporting_triangle_job,
    "crash_location_repair": S.crash_location_repair_job,
    "public_person_release": release.public_person_release_job,
    "crash_factor_combinations": factors.crash_factor_combinations_job,
    "county_crash_forecast": forecast.county_crash_forecast_job,
    "duplicate_crash_reports": duplicates.duplicate_crash_reports_job,
    "expected_final_deaths": forecast.expected_final_deaths_job,
    "dangerous_road_segments": roads.dangerous_road_segments_job,
    "nearest_earlier_crashes": nearest.nearest_earlier_crashes_job,
    "ranked_narrative_search": search_index.ranked_narrative_search_job,
    "time_to_next_charge": offenders.time_to_next_charge_job,
    "vehicle_crash_histories": vehicles.vehicle_crash_histories_job,
    "staged_crash_rings": vehicles.staged_crash_rings_job,
    "county_rate_changes": rates.county_rate_changes_job,
    "private_crash_counts": private_counts.private_crash_counts_job,
}
