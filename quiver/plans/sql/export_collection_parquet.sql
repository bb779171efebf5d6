-- The exported copy holds every stored row unchanged.
SELECT * FROM insert_log
