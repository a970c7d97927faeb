-- uses: discover_segment_visits
SELECT DISTINCT month, segment, id FROM discover_segment_visits WHERE id IS NOT NULL AND segment IS NOT NULL
