-- The interpolation methods that a sheet may name.
SELECT unnest(['linear', 'time', 'index', 'values', 'slinear', 'pad', 'ffill', 'zero', 'bfill',
               'backfill', 'nearest']) AS method
