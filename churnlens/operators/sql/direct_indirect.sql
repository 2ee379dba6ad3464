SELECT offer_total, indirect, offer_total - indirect AS direct,
       CASE WHEN offer_total = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * indirect / offer_total END AS indirect_share,
       CASE WHEN offer_total = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * (offer_total - indirect) / offer_total END AS direct_share
FROM offer_totals
