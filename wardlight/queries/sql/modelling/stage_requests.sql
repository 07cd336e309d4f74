FROM staged
