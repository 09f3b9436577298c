SELECT
  coalesce(list_sort(list(DISTINCT member_casual) FILTER (WHERE member_casual IS NOT NULL)), []) AS rider_types,
  coalesce(list_sort(list(DISTINCT rideable_type) FILTER (WHERE rideable_type IS NOT NULL)), []) AS bike_types
FROM ride_mart
