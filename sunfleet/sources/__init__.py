"""Reading and writing: strict table scans, caller SQL, JDBC, landed uploads and the outbox."""
