-- Maintenance KPIs over raw maintenance events. Rows with a negative or null downtime or cost are left
-- out; repeated rows count. With no row left the result is one row: count 0, the other figures null.
SELECT
    SUM(cost_eur)                                                   AS total_maintenance_cost,
    CAST(SUM(downtime_min) AS BIGINT)                               AS total_downtime_minutes,
    COUNT(*)                                                        AS total_maintenance_events,
    CAST(SUM(CASE WHEN reason = 'Unplanned Breakdown' THEN 1 ELSE 0 END) AS BIGINT)
                                                                    AS unplanned_breakdowns,
    AVG(downtime_min)                                               AS avg_downtime_per_event
FROM maintenance_events
WHERE downtime_min >= 0 AND cost_eur >= 0
