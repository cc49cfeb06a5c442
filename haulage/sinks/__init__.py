"""Writers: catalog tables, delimited and fixed-width text exports."""
