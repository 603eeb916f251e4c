"""Graph analytics jobs for athletes and teams."""
