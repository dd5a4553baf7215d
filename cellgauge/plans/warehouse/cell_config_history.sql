WITH marked AS (
    SELECT *, (frequency_band, dl_earfcn, dl_bandwidth, txrx_mode) AS settings,
        settings IS DISTINCT FROM lag(settings) OVER (PARTITION BY cell_name ORDER BY hour_start) AS changed,
        row_number() OVER (PARTITION BY cell_name ORDER BY hour_start DESC) AS from_end
    FROM readings
    WHERE frequency_band IS NOT NULL AND dl_earfcn IS NOT NULL AND dl_bandwidth IS NOT NULL AND txrx_mode IS NOT NULL
)
SELECT cell_name, row_number() OVER versions::INT AS version_no, frequency_band, dl_earfcn, dl_bandwidth, txrx_mode,
    hour_start AS valid_from, lead(hour_start) OVER versions AS valid_to,
    from_end - lead(from_end, 1, 0) OVER versions AS readings
FROM marked WHERE changed WINDOW versions AS (PARTITION BY cell_name ORDER BY hour_start)
