-- Bucket means for five minutes, an hour and a day.
-- Uses: bucket_means
SELECT * FROM bucket_means WHERE bucket_minutes <> 15
