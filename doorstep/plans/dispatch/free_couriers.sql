-- The latest report with a position of every courier in every dispatch round.
SELECT *
FROM courier_reports
WHERE isfinite(lng) AND isfinite(lat)
QUALIFY row_number() OVER (
    PARTITION BY round_id, delivery_user_id ORDER BY reported_at DESC, report_id DESC) = 1
