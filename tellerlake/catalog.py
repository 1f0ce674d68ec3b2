"""Job registry. Each job takes a SparkSession and a data directory, and returns a DataFrame."""

from tellerlake.plans.fraud import backtest, outflows, patterns
from tellerlake.plans.history import customer_trail, ledger, replica, versions
from tellerlake.plans.ingest import bronze, snapshot, upkeep
from tellerlake.plans.learning import (
    behaviour,
    forecast,
    fraud_model,
    inactivity,
    segments,
)
from tellerlake.plans.monitoring import backlog, delivery, loads, payloads
from tellerlake.plans.network import identities, transfers
from tellerlake.plans.quality import constraints, intervals, reports, tracking
from tellerlake.plans.reporting import (
    accounts,
    customers,
    dashboards,
    estimates,
    headlines,
)
from tellerlake.plans.warehouse import (
    dimensions,
    erasure,
    expiry,
    facts,
    marts,
    quarantine,
    refresh,
    rollups,
    snapshots,
    staging,
)
from tellerlake.streaming import (
    account_state,
    activity,
    catch_up,
    dedupe,
    fraud_alerts,
    landing,
    net_flows,
    posting_match,
    warehouse,
)

AREAS = {
    "Landing and bronze": (
        snapshot.cdc_initial_snapshot,
        landing.stream_landing,
        landing.stream_landing_restart,
        landing.stream_bronze_load,
        bronze.bronze_pending_files,
        bronze.bronze_file_isolation,
        bronze.bronze_load,
        bronze.ingestion_audit,
        bronze.landing_archive,
        bronze.bronze_load_restart,
        upkeep.bronze_compaction,
        upkeep.deleted_customer_purge,
    ),
    "Warehouse": (
        staging.cdc_flatten_customers,
        staging.cdc_flatten_accounts,
        staging.stg_customers,
        staging.stg_accounts,
        staging.stg_transactions,
        snapshots.customers_snapshot,
        snapshots.accounts_snapshot,
        dimensions.dim_customers,
        dimensions.dim_accounts,
        facts.fact_transactions,
        facts.fact_increment,
        facts.fact_incremental_merge,
        facts.fact_late_account_repair,
        facts.fact_rebuild_drift,
        rollups.account_activity,
        rollups.customer_activity,
        rollups.customer_holdings,
        rollups.hourly_activity,
        marts.account_summary,
        marts.customer_summary,
        marts.fraud_monitoring,
        refresh.warehouse_full_refresh,
        refresh.warehouse_incremental_refresh,
        refresh.warehouse_refresh_restart,
        warehouse.stream_warehouse_refresh,
        catch_up.warehouse_catch_up,
        quarantine.cdc_quarantine_replay,
        erasure.warehouse_customer_erasure,
        expiry.warehouse_expiry,
    ),
    "Data quality": (
        reports.dq_report,
        reports.dq_not_null,
        reports.dq_unique,
        reports.dq_accepted_values,
        reports.dq_relationships,
        reports.dq_business_rules,
        constraints.dq_source_constraints,
        intervals.dq_history_integrity,
        tracking.dq_violation_tracking,
        replica.source_reconciliation,
        replica.source_reconciliation_summary,
    ),
    "Feed and load monitoring": (
        payloads.cdc_rejected_events,
        payloads.cdc_safe_casts,
        payloads.cdc_schema_drift,
        delivery.cdc_change_volume,
        delivery.cdc_offset_gaps,
        delivery.cdc_out_of_order,
        delivery.approx_hot_keys,
        backlog.cdc_consumer_lag,
        backlog.landing_partitions,
        loads.audit_reconciliation,
        loads.ingestion_latency,
        loads.load_retry_report,
    ),
    "Histories in log order": (
        replica.cdc_apply_deletes,
        replica.scd2_hard_deletes,
        versions.scd2_full_history,
        versions.scd2_attribute_history,
        versions.scd2_missed_changes,
        versions.fact_point_in_time,
        versions.account_daily_balances,
        customer_trail.customer_change_trail,
        ledger.ledger_balances,
        ledger.pending_settlement,
    ),
    "Reports": (
        dashboards.dashboard_customer_kpis,
        dashboards.dashboard_account_activity,
        dashboards.dashboard_transaction_trends,
        dashboards.dashboard_fraud_metrics,
        headlines.dashboard_refresh,
        customers.top_customers,
        customers.customer_cohort_retention,
        accounts.account_statement,
        accounts.dormant_accounts,
        estimates.approx_active_accounts,
        estimates.approx_amount_quantiles,
    ),
    "Fraud rules and networks": (
        patterns.fraud_rolling_velocity,
        patterns.fraud_split_deposits,
        patterns.fraud_amount_outliers,
        patterns.fraud_duplicate_payments,
        outflows.fraud_pass_through,
        outflows.fraud_after_contact_change,
        backtest.fraud_rule_backtest,
        transfers.fraud_round_trips,
        transfers.fraud_money_trail,
        transfers.transfer_components,
        transfers.transfer_rank,
        transfers.transfer_communities,
        identities.customer_identity_clusters,
    ),
    "Live tables": (
        dedupe.stream_dedupe_messages,
        account_state.stream_late_data,
        activity.stream_hourly_activity,
        activity.stream_account_sessions,
        fraud_alerts.stream_fraud_alerts,
        net_flows.stream_net_flows,
        posting_match.stream_posting_match,
    ),
    "Learned models": (
        fraud_model.fraud_classifier,
        behaviour.transaction_anomaly_scores,
        segments.customer_segments,
        inactivity.account_inactivity_model,
        forecast.transaction_volume_forecast,
    ),
}

JOBS = {job.__name__: job for jobs in AREAS.values() for job in jobs}
