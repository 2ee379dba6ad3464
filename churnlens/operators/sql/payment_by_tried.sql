SELECT method, no_session, tried FROM payment_by_tried
