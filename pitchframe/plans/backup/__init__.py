"""Full database snapshots, change exports and table copies in a relational database."""
