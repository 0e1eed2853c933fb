WITH weekly AS (
    SELECT
        week_start,
        track_id,
        count(*) AS times_played,
        row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, track_id) AS place
    FROM history
    GROUP BY week_start, track_id
)
SELECT
    this.week_start,
    CAST(this.place AS INTEGER) AS rank,
    this.track_id,
    this.times_played,
    earlier.place AS previous_rank,
    count(*) OVER (PARTITION BY this.track_id ORDER BY this.week_start) AS weeks_on_chart
FROM weekly AS this
LEFT JOIN weekly AS earlier
    ON earlier.track_id = this.track_id AND earlier.week_start = this.week_start - 7
WHERE this.place <= 10
