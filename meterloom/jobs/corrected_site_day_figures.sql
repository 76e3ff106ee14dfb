-- uses: merged_registry as devices, site_day_figures
SELECT * FROM site_day_figures
