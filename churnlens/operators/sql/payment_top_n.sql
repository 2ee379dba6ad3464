SELECT rank, method, customers, no_session, tried FROM (
    SELECT t.method, t.customers, p.no_session, p.tried,
           row_number() OVER (ORDER BY t.customers DESC, t.method ASC) AS rank
    FROM payment_total t JOIN payment_by_tried p ON p.method = t.method
) WHERE rank <= 10
