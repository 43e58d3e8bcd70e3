"""Every query of the package by name, each a function of ``(spark, tables_folder)``."""

from __future__ import annotations

from .plans import delays, dispatch, forecast, geo, kpis, model, orders, pings, reports, returns, riders, shipments, tickets, tracks, workload
from .sinks import history, ledger
from .streaming import alerts, events, live

BATCH = {
    fn.__name__: fn
    for fn in (
        orders.order_monitor, orders.clean_orders, orders.order_sla, orders.slot_tracker, orders.location_audit,
        orders.otp_verification, orders.decode_order_codes,
        riders.rider_attendance, riders.rider_performance, riders.rider_order_counts, riders.cluster_load,
        riders.issue_pivot, riders.attendance_summary, riders.shift_adherence_rates, riders.rider_utilisation,
        riders.rider_tenure_activity,
        pings.rider_location, pings.latest_ping, pings.latest_fresh_ping, pings.last_ping_today,
        pings.latest_session, pings.rider_daily_distance, pings.ping_speed_anomalies, pings.ping_activity_sessions,
        pings.zone_geofence_violations, pings.distinct_active_riders_approx,
        shipments.shipment_lifecycle, shipments.state_time_pivot, shipments.shipment_state_dwell,
        shipments.shipment_attempt_outcomes, shipments.shipment_rto_rate_by_client,
        tickets.ticket_monitor, tickets.ticket_resolution_times, tickets.ticket_claims_by_rider,
        reports.incremental_scan, reports.call_stats, reports.order_version_history,
        reports.order_status_transitions, reports.late_change_report, reports.duplicate_row_audit,
        reports.order_lifecycle_funnel, reports.daily_sla_compliance_by_chain, reports.cluster_hourly_load,
        reports.cancellation_reasons_by_chain, reports.top_riders_by_deliveries,
        reports.top_outlets_by_late_pickups, reports.payment_mode_daily, reports.rider_issue_counts,
        reports.code_verification_rate, reports.verification_distance_outliers, reports.order_stage_distances,
        reports.pickup_address_drift, reports.stage_duration_quantiles,
        geo.nearest_zone_mismatch,
        kpis.rider_daily_kpis, kpis.zone_hourly_supply_demand, kpis.stale_open_orders,
        kpis.uncovered_zone_hours, reports.chain_daily_scorecard,
        workload.rider_idle_gaps, workload.order_backlog_timeline, workload.attendance_reconciliation,
        tracks.delivery_track_audit, tracks.delivery_proof, tracks.rider_trips,
        delays.late_delivery_causes, delays.order_timeline, forecast.zone_demand_forecast,
    )
}

#: Jobs that run iterations, fit models, write stores or run streams before returning.
JOBS = {
    fn.__name__: fn
    for fn in (
        dispatch.dispatch_plan, geo.zone_recentre_kmeans, geo.rider_outlet_components, model.delivery_time_model, returns.return_risk,
        history.order_log_load, ledger.chain_billing, alerts.sla_breach_alerts,
        live.job_status, live.view_documents, live.live_view_documents,
        live.order_monitor_stream, live.order_sla_stream, live.shipment_lifecycle_stream,
        events.ping_stream_latest, events.order_change_dedup_stream, events.order_changes_windowed,
        events.ping_sessions_stream, events.ping_windows_late_drop,
    )
}

QUERIES = {**BATCH, **JOBS}
