"""Fleet transformations: device registry, reporting status and device states."""
