"""Analyses that explain the KPIs: backlogs, outliers, cohorts and collaboration networks."""
