FROM ($explode_readings) WHERE dt BETWEEN -62135596800 AND 253402300799
