"""The master view over the three staging tables, its refresh jobs and the dashboard extracts."""
