-- One row per distinct whole row of the insert log.
SELECT DISTINCT * FROM insert_log
