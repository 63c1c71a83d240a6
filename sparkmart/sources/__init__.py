"""Sources and sinks: raw exports, JDBC databases, literal code tables, published layers."""
