"""Jobs: each reads the app's tables from a folder, runs operators and returns (or writes) the result."""
