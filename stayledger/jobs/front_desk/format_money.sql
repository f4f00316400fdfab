WITH written AS (
    SELECT DISTINCT payment_id, lang, currency,
        if(amount < 0, '-', '') || format('{:,}', trunc(abs(amount))::BIGINT)
            || right(amount::VARCHAR, 3) AS digits
    FROM payments LEFT JOIN partners USING (partner_id)
)
SELECT payment_id, lang,
    if(lang = 'es' OR starts_with(lang, 'es_'), translate(digits, ',.', '.,'), digits)
        || ' ' || currency AS amount_text
FROM written
