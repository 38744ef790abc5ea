"""Writers: table replacement, partitioned publishing, CSV export, JDBC."""
