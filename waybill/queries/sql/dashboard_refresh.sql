SELECT table_name, page, row_count, coalesce(control, 0)::BIGINT AS control_total
FROM (
    SELECT 'executive_kpis', 1, count(*), sum(items) FROM executive_kpis
    UNION ALL
    SELECT 'revenue_sparkline_paths', 1, count(*), sum(days) FROM revenue_sparkline_paths
    UNION ALL
    SELECT 'fulfillment_waterfall', 2, count(*), sum(measured_items) FROM fulfillment_waterfall
    UNION ALL
    SELECT 'phase_vs_target', 2, count(*), sum(measured_items) FROM phase_vs_target
    UNION ALL
    SELECT 'volume_vs_delivery', 2, count(*), sum(items) FROM volume_vs_delivery
    UNION ALL
    SELECT 'negative_review_rate', 3, count(*), sum(negative_rows) FROM negative_review_rate
    UNION ALL
    SELECT 'late_star_penalty', 3, count(*), sum(late_rows) FROM late_star_penalty
    UNION ALL
    SELECT 'score_by_variance', 3, count(*), sum(scored_rows) FROM score_by_variance
    UNION ALL
    SELECT 'seller_risk_matrix', 3, count(*), sum(orders) FROM seller_risk_matrix
) AS tiles(table_name, page, row_count, control)
