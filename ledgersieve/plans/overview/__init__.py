"""Jobs and reports that span the whole audit."""
