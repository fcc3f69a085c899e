-- The ten headline figures.
SELECT metric, value FROM ${headline_figures}
