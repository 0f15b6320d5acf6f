"""Result tables and outputs: keyed, hash-bucketed Parquet tables with
replay-safe commits; the quarantine for rejected messages; writes by column
position and INSERT ... SELECT; schema-cloned tap tables; message publishing."""
