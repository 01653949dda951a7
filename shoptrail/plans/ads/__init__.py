"""Ad feed reports and batch maintenance of the ad tables."""
