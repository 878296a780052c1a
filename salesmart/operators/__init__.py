"""DataFrame operators: cleaning, checks, KPIs, reports, semantic model, dashboards."""
