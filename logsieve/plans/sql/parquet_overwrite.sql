-- What remains after writing the manifest and then the log to one path: the log.
SELECT * FROM interaction_log
