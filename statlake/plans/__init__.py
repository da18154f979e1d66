"""Collection planning: identify pending requests, prioritize them and assign them to workers."""
