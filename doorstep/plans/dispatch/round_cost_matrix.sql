-- uses: scored(round_pairs)
SELECT round_id, order_id, delivery_user_id, p50 AS eta_minutes, travel_minutes,
       p50 + travel_minutes AS cost
FROM scored_round_pairs
