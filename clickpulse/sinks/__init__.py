"""Writers: catalog tables, appends stamped with a run id, JDBC, keyed-store layouts."""
