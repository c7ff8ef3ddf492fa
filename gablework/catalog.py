"""Registry of jobs by name. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from gablework.plans.analytics import activity, demand, market, similarity, trends
from gablework.plans.loading import appends, upsert
from gablework.plans.maintenance import (
    accounts,
    archive,
    layout,
    lifecycle,
    masking,
    orphans,
    renumber,
    repair,
    restore,
    subset,
    transfer,
)
from gablework.plans.models import price, recommend, segments, sold
from gablework.plans.quality import (
    audit,
    dependencies,
    distributions,
    keys,
    plausibility,
    profile,
    quarantine,
    values,
)
from gablework.plans.reports import ad_hoc, batch, full_lists, standard
from gablework.plans.seeding import (
    database,
    growth,
    lookalike_database,
    lookalike_listings,
    single_tables,
)
from gablework.streaming import bursts, follow_ups, live_reports, loads

_ALL = (
    standard.cheapest_listings,
    standard.listings_per_user,
    standard.popular_cities,
    standard.favorite_listings,
    standard.most_photographed,
    standard.recent_inquiries,
    ad_hoc.ad_hoc_sql,
    batch.run_all_reports,
    full_lists.all_active_listings_by_price,
    full_lists.all_favorite_listings,
    full_lists.all_recent_inquiries,
    database.seed_database,
    database.reseed_database,
    growth.grow_database,
    database.seed_audit_and_report,
    lookalike_database.seed_lookalike_database,
    lookalike_listings.seed_lookalike_listings,
    single_tables.seed_users,
    single_tables.seed_listings,
    single_tables.seed_property_images,
    single_tables.seed_favorites,
    single_tables.seed_inquiries,
    single_tables.sample_foreign_key,
    appends.load_all_tables,
    appends.load_users_skip_duplicates,
    appends.load_listings_strict,
    appends.load_images_skip_duplicates,
    appends.load_favorites_skip_duplicates,
    appends.load_inquiries_strict,
    appends.load_resume_after_stop,
    appends.assign_ids,
    appends.apply_defaults,
    upsert.upsert_listings,
    audit.audit_database,
    keys.check_primary_keys,
    keys.check_unique_columns,
    keys.check_unique_composites,
    keys.check_foreign_keys,
    keys.id_bounds_and_gaps,
    plausibility.check_plausibility,
    profile.approx_column_profile,
    profile.approx_hot_keys,
    distributions.compare_distributions,
    dependencies.discover_column_dependencies,
    quarantine.quarantine_invalid_rows,
    values.check_not_null,
    values.check_user_identity,
    values.check_image_order,
    values.check_inquiry_contact,
    values.check_enums,
    values.check_type_bounds,
    accounts.duplicate_account_groups,
    accounts.merge_duplicate_accounts,
    lifecycle.create_and_import_tables,
    lifecycle.clear_database,
    orphans.remove_orphans,
    renumber.renumber_ids,
    renumber.repair_image_slots,
    repair.repair_database,
    subset.sample_consistent_subset,
    transfer.database_round_trip,
    transfer.text_file_round_trip,
    transfer.export_sql_dump,
    transfer.table_checksums,
    restore.dump_and_restore_database,
    masking.mask_database,
    layout.partition_store,
    archive.archive_old_rows,
    activity.user_activity,
    activity.listing_overview,
    activity.agent_workload,
    demand.inquiries_trailing_30_days,
    demand.approx_inquirers_per_city,
    demand.favorite_to_inquiry_conversion,
    demand.listing_popularity_rank,
    market.cheapest_listings_per_city,
    market.market_summary,
    market.approx_price_quantiles,
    similarity.duplicate_listings,
    similarity.listings_saved_together,
    similarity.comparable_listings,
    trends.monthly_price_index,
    trends.signup_cohort_retention,
    price.estimate_listing_price,
    recommend.recommend_listings,
    segments.segment_listings,
    sold.predict_listing_sold,
    bursts.stream_inquiry_bursts,
    follow_ups.stream_inquiries_after_favorite,
    live_reports.stream_popular_cities,
    live_reports.stream_daily_inquiries,
    live_reports.stream_recent_inquiries,
    loads.stream_load_users,
    loads.stream_load_favorites,
    loads.stream_load_inquiries,
)

JOBS = {job.__name__: job for job in _ALL}
