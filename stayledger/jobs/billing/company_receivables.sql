WITH RECURSIVE belongs AS (
    SELECT partner_id, company_id FROM partners
    WHERE company_id IN (SELECT partner_id FROM partners)
), above AS (
    SELECT partner_id, company_id AS firm FROM belongs
    UNION
    SELECT a.partner_id, b.company_id FROM above a JOIN belongs b ON b.partner_id = a.firm
), tops AS (
    SELECT partner_id, min(firm) AS top_partner_id
    FROM (SELECT * FROM above UNION SELECT company_id, company_id FROM belongs)
    WHERE firm NOT IN (SELECT partner_id FROM belongs)
        OR firm IN (SELECT firm FROM above WHERE firm = partner_id)
    GROUP BY partner_id
), paid AS (
    SELECT folio_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY folio_id
), owing AS (
    SELECT partner_id, currency,
        coalesce(amount_untaxed, 0) + coalesce(amount_tax, 0) - coalesce(paid, 0) AS balance
    FROM folios LEFT JOIN paid USING (folio_id) WHERE state IS DISTINCT FROM 'cancel'
)
SELECT top_partner_id, currency, firm.name AS top_name, count(*) AS folios,
    count(DISTINCT o.partner_id) AS guests, sum(balance)::DECIMAL(18, 2) AS amount_due
FROM owing o JOIN tops USING (partner_id) JOIN partners firm ON firm.partner_id = top_partner_id
WHERE balance > 0 GROUP BY ALL
