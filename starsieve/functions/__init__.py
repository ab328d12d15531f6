"""Row-level column expressions that are compiled by Catalyst and require no shuffle."""
