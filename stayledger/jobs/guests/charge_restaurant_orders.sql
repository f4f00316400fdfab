WITH decided AS (
    SELECT folio_id, coalesce(amount_untaxed, 0) + coalesce(amount_tax, 0) AS saved,
        o.partner_id IS NOT NULL AND NOT coalesce(hotel_policy = 'picking'
            AND (state IN ('cancel', 'done') OR invoice_status = 'invoiced'), false) AS posted,
        coalesce(len([1 FOR entry IN order_list IF entry IS NOT NULL]), 0)
            + if(tax <> 0, 1, 0) AS lines,
        coalesce(list_sum([entry.item_qty * entry.item_rate FOR entry IN order_list]), 0)
            + coalesce(tax, 0) AS worth
    FROM restaurant_orders o JOIN folios USING (folio_id) WHERE is_folio
), paid AS (
    SELECT folio_id, sum(amount) AS amount
    FROM (SELECT DISTINCT payment_id, folio_id, amount FROM payments) GROUP BY folio_id
)
SELECT folio_id, count(*) FILTER (posted) AS orders_posted,
    count(*) FILTER (NOT posted) AS orders_refused,
    coalesce(sum(lines) FILTER (posted), 0)::BIGINT AS lines_added,
    coalesce(sum(worth) FILTER (posted), 0)::DECIMAL(18, 2) AS amount_charged,
    (saved + amount_charged)::DECIMAL(18, 2) AS amount_total,
    (amount_total - coalesce(amount, 0))::DECIMAL(18, 2) AS amount_balance
FROM decided LEFT JOIN paid USING (folio_id) GROUP BY folio_id, saved, amount
