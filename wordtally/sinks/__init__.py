"""Where results go: console, text folders, bus topics, key-value stores, JDBC tables."""
