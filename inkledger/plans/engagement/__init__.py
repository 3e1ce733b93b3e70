"""Publisher engagement metrics: publishing volume and activity frequency."""
