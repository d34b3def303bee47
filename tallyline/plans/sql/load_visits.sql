-- uses: visits
SELECT
    line_id, last_name, first_name, mid_name, arrival_raw, appointment_raw, host_last, host_first, arrival_ts,
    appointment_ts
FROM visits
