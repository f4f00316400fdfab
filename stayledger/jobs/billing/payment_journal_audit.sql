WITH sums AS (
    SELECT DISTINCT payment_id, warehouse_id, amount,
        coalesce(list_sum([line.debit FOR line IN move_lines]), 0)::DECIMAL(18, 2) AS total_debit,
        coalesce(list_sum([line.credit FOR line IN move_lines]), 0)::DECIMAL(18, 2) AS total_credit,
        CASE WHEN coalesce(list_count(move_lines), 0) = 0 THEN 'no_lines'
            WHEN total_debit <> total_credit THEN 'unbalanced'
            WHEN p.currency = h.currency AND total_debit <> amount THEN 'amount_mismatch'
        END AS finding
    FROM payments p LEFT JOIN hotels h USING (warehouse_id)
    WHERE state IS DISTINCT FROM 'draft'
)
SELECT * FROM sums WHERE finding IS NOT NULL
