"""Pipeline stages from raw files to audited reports. Each job reads stored inputs and writes an output directory."""
