"""Sources: the landing tables, the gazetteer, feed files and the remote feed."""
