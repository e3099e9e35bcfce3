"""DataFrame operators: traffic counts, detection rules, blocklists and reports."""
